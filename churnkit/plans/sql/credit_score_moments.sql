WITH customers AS (SELECT DISTINCT * FROM bank_customers)
SELECT Exited, count(*) AS n, avg(CreditScore) AS mean_creditscore, stddev_samp(CreditScore) AS std_creditscore
FROM customers GROUP BY Exited
