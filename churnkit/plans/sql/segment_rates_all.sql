WITH customers AS (SELECT DISTINCT * FROM bank_customers),
pairs AS (
  SELECT 'Gender' AS segment_column, Gender AS segment_value, Exited FROM customers
  UNION ALL SELECT 'Geography', Geography, Exited FROM customers
  UNION ALL SELECT 'IsActiveMember', CAST(IsActiveMember AS VARCHAR), Exited FROM customers
  UNION ALL SELECT 'NumOfProducts', CAST(NumOfProducts AS VARCHAR), Exited FROM customers
  UNION ALL SELECT 'all', NULL, Exited FROM customers),
agg AS (SELECT segment_column, segment_value, count(*) AS total_customers,
               CAST(sum(CASE WHEN Exited = 1 THEN 1 ELSE 0 END) AS BIGINT) AS churned_customers
        FROM pairs GROUP BY segment_column, segment_value)
SELECT segment_column, segment_value, total_customers, churned_customers,
       CAST((20000 * churned_customers + total_customers) // (2 * total_customers) AS DOUBLE) / 100 AS churn_rate_pct
FROM agg
