-- Exact median age per (Pclass, Sex) over current passengers.
WITH cur AS (
    SELECT * FROM passengers
    QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC) = 1
)
SELECT Pclass, Sex, median(Age) AS median_age, count(Age) AS ages, count(*) AS passengers
FROM cur GROUP BY Pclass, Sex
