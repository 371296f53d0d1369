-- First five current passengers by PassengerId.
WITH cur AS (
    SELECT * FROM passengers
    QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC) = 1
)
SELECT * FROM cur ORDER BY PassengerId LIMIT 5
