-- Missing ages filled with the (Pclass, Sex) median.
WITH cur AS (
    SELECT * FROM passengers
    QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC) = 1
), meds AS (
    SELECT Pclass, Sex, median(Age) AS median_age FROM cur GROUP BY Pclass, Sex
)
SELECT c.PassengerId, coalesce(c.Age, m.median_age) AS Age,
       (c.Age IS NULL AND m.median_age IS NOT NULL) AS imputed
FROM cur c LEFT JOIN meds m ON c.Pclass = m.Pclass AND c.Sex = m.Sex
