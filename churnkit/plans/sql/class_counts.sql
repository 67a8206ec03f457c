WITH customers AS (SELECT DISTINCT * FROM bank_customers)
SELECT Exited, count(*) AS count FROM customers WHERE Exited IS NOT NULL GROUP BY Exited
