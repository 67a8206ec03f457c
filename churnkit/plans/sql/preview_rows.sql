WITH customers AS (SELECT DISTINCT * FROM bank_customers)
SELECT * FROM customers ORDER BY RowNumber LIMIT 5
