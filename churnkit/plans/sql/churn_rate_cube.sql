WITH customers AS (SELECT DISTINCT * FROM bank_customers),
agg AS (SELECT Geography, Gender, IsActiveMember, NumOfProducts,
               grouping(Geography, Gender, IsActiveMember, NumOfProducts) AS gid,
               count(*) AS total_customers,
               CAST(sum(CASE WHEN Exited = 1 THEN 1 ELSE 0 END) AS BIGINT) AS churned_customers
        FROM customers GROUP BY CUBE (Geography, Gender, IsActiveMember, NumOfProducts))
SELECT concat_ws(',', CASE WHEN gid & 8 = 0 THEN 'Geography' END, CASE WHEN gid & 4 = 0 THEN 'Gender' END,
                 CASE WHEN gid & 2 = 0 THEN 'IsActiveMember' END, CASE WHEN gid & 1 = 0 THEN 'NumOfProducts' END) AS grouped_by,
       Geography, Gender, IsActiveMember, NumOfProducts, total_customers, churned_customers,
       CAST((20000 * churned_customers + total_customers) // (2 * total_customers) AS DOUBLE) / 100 AS churn_rate_pct
FROM agg
