-- Distinct port (mode-filled), title and deck values in first-seen order.
WITH cur AS (
    SELECT * FROM passengers
    QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC) = 1
), ports AS (
    SELECT Embarked, count(*) AS cnt, min(PassengerId) AS first_seen FROM cur
    WHERE Embarked IS NOT NULL GROUP BY Embarked
), first_port AS (
    SELECT Embarked, cnt FROM ports ORDER BY cnt DESC, first_seen ASC LIMIT 1
), d AS (
    SELECT c.PassengerId, coalesce(c.Embarked, f.Embarked) AS Embarked,
           CASE WHEN nullif(regexp_extract(Name, '([A-Za-z]+)\.', 1), '') IN ('Mr', 'Miss', 'Mrs', 'Master') THEN nullif(regexp_extract(Name, '([A-Za-z]+)\.', 1), '') ELSE 'Rare' END AS Title,
           coalesce(substr(c.Cabin, 1, 1), 'Unknown') AS Deck
    FROM cur c LEFT JOIN first_port f ON true
), firsts AS (
    SELECT 'Embarked' AS column_name, Embarked AS value, min(PassengerId) AS first_passenger FROM d WHERE Embarked IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'Title', Title, min(PassengerId) FROM d GROUP BY 2
    UNION ALL SELECT 'Deck', Deck, min(PassengerId) FROM d GROUP BY 2
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_passenger) AS INTEGER) AS rank, first_passenger
FROM firsts
