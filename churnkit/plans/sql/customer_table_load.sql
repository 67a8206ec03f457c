WITH customers AS (SELECT DISTINCT * FROM bank_customers),
shared AS (SELECT CustomerId FROM customers WHERE CustomerId IS NOT NULL GROUP BY CustomerId HAVING count(*) > 1),
kept AS (SELECT * FROM customers
         WHERE CustomerId IS NOT NULL
           AND CustomerId NOT IN (SELECT CustomerId FROM shared)
           AND coalesce(length(Surname) <= 50, TRUE)
           AND coalesce(length(Geography) <= 20, TRUE)
           AND coalesce(length(Gender) <= 10, TRUE))
SELECT * FROM kept
