-- Sorted-order codes of the distinct Sex values.
WITH cur AS (
    SELECT * FROM passengers
    QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC) = 1
)
SELECT Sex, CAST(row_number() OVER (ORDER BY Sex) - 1 AS INTEGER) AS code, passengers
FROM (SELECT Sex, count(*) AS passengers FROM cur WHERE Sex IS NOT NULL GROUP BY Sex)
