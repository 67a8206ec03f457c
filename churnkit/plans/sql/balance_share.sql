WITH customers AS (SELECT DISTINCT * FROM bank_customers),
agg AS (SELECT CAST(sum(CASE WHEN Exited = 1 THEN Balance * 100 ELSE 0 END) AS HUGEINT) AS churned_cents,
               CAST(sum(Balance * 100) AS HUGEINT) AS all_cents,
               count(*) AS total, CAST(sum(CASE WHEN Exited = 1 THEN 1 ELSE 0 END) AS BIGINT) AS churned
        FROM customers)
SELECT CASE WHEN all_cents > 0 THEN CAST((20000 * churned_cents + all_cents) // (2 * all_cents) AS DOUBLE) / 100
            WHEN all_cents < 0 THEN -CAST((20000 * churned_cents - all_cents) // (-2 * all_cents) AS DOUBLE) / 100
       END AS pct_balance_from_churned,
       CAST((20000 * churned + total) // (2 * total) AS DOUBLE) / 100 AS pct_customers_churned
FROM agg
