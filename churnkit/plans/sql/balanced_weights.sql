WITH customers AS (SELECT DISTINCT * FROM bank_customers),
shared AS (SELECT CustomerId FROM customers WHERE CustomerId IS NOT NULL GROUP BY CustomerId HAVING count(*) > 1),
kept AS (SELECT * FROM customers
         WHERE CustomerId IS NOT NULL
           AND CustomerId NOT IN (SELECT CustomerId FROM shared)
           AND coalesce(length(Surname) <= 50, TRUE)
           AND coalesce(length(Geography) <= 20, TRUE)
           AND coalesce(length(Gender) <= 10, TRUE)),
model AS (SELECT * FROM kept
          WHERE Exited IS NOT NULL AND CreditScore IS NOT NULL AND Geography IS NOT NULL AND Gender IS NOT NULL
            AND Age IS NOT NULL AND Tenure IS NOT NULL AND Balance IS NOT NULL AND NumOfProducts IS NOT NULL
            AND HasCrCard IS NOT NULL AND IsActiveMember IS NOT NULL AND EstimatedSalary IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(CustomerId AS VARCHAR)), CustomerId) AS pos,
                  count(*) OVER () AS n
           FROM model),
split AS (SELECT *, CASE WHEN pos <= ceil(n / 5) THEN 'test' ELSE 'train' END AS split FROM ranked),
train AS (SELECT * FROM split WHERE split = 'train'),
classes AS (SELECT Exited, count(*) AS nc FROM train GROUP BY Exited)
SELECT t.CustomerId, t.Exited,
       CAST((SELECT count(*) FROM train) AS DOUBLE) / (2 * c.nc) AS weight
FROM train t JOIN classes c ON t.Exited = c.Exited
