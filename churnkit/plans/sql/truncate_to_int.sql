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
            AND HasCrCard IS NOT NULL AND IsActiveMember IS NOT NULL AND EstimatedSalary IS NOT NULL)
SELECT CustomerId, CAST(CreditScore AS BIGINT) AS CreditScore, CAST(Age AS BIGINT) AS Age,
       CAST(Tenure AS BIGINT) AS Tenure, CAST(trunc(Balance) AS BIGINT) AS Balance,
       CAST(NumOfProducts AS BIGINT) AS NumOfProducts, CAST(HasCrCard AS BIGINT) AS HasCrCard,
       CAST(IsActiveMember AS BIGINT) AS IsActiveMember, CAST(trunc(EstimatedSalary) AS BIGINT) AS EstimatedSalary,
       CAST(Geography IS NOT DISTINCT FROM 'Germany' AS BIGINT) AS Geography_Germany,
       CAST(Geography IS NOT DISTINCT FROM 'Spain' AS BIGINT) AS Geography_Spain,
       CAST(Gender IS NOT DISTINCT FROM 'Male' AS BIGINT) AS Gender_Male, Exited
FROM model
