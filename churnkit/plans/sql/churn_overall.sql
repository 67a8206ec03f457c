WITH customers AS (SELECT DISTINCT * FROM bank_customers),
agg AS (SELECT count(*) AS total_customers,
               CAST(sum(CASE WHEN Exited = 1 THEN 1 ELSE 0 END) AS BIGINT) AS churned_customers
        FROM customers)
SELECT total_customers, churned_customers,
       CASE WHEN total_customers > 0 THEN CAST((20000 * churned_customers + total_customers) // (2 * total_customers) AS DOUBLE) / 100 END AS churn_rate_pct
FROM agg
