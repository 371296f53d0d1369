-- Missing ports filled with the first-seen mode.
WITH cur AS (
    SELECT * FROM passengers
    QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC) = 1
), ports AS (
    SELECT Embarked, count(*) AS cnt, min(PassengerId) AS first_seen FROM cur
    WHERE Embarked IS NOT NULL GROUP BY Embarked
), first_port AS (
    SELECT Embarked, cnt FROM ports ORDER BY cnt DESC, first_seen ASC LIMIT 1
)
SELECT c.PassengerId, coalesce(c.Embarked, f.Embarked) AS Embarked,
       (c.Embarked IS NULL AND f.Embarked IS NOT NULL) AS imputed
FROM cur c LEFT JOIN first_port f ON true
