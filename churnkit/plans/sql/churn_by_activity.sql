WITH customers AS (SELECT DISTINCT * FROM bank_customers),
agg AS (SELECT IsActiveMember, count(*) AS total_customers,
               CAST(sum(CASE WHEN Exited = 1 THEN 1 ELSE 0 END) AS BIGINT) AS churned_customers
        FROM customers GROUP BY IsActiveMember)
SELECT IsActiveMember, total_customers, churned_customers, CAST((20000 * churned_customers + total_customers) // (2 * total_customers) AS DOUBLE) / 100 AS churn_rate_pct
FROM agg
