WITH customers AS (SELECT DISTINCT * FROM bank_customers)
SELECT Exited, count(*) AS total_customers, CAST(avg(Balance) AS DOUBLE) AS avg_balance
FROM customers GROUP BY Exited
