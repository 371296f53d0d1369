-- Current passengers: the latest loaded version of each PassengerId.
WITH cur AS (
    SELECT * FROM passengers
    QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC) = 1
)
SELECT * FROM cur
