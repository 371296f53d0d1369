-- Cabin flag, family size, alone flag, bucketed title and deck letter.
WITH cur AS (
    SELECT * FROM passengers
    QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC) = 1
)
SELECT PassengerId,
       CAST(Cabin IS NOT NULL AS INTEGER) AS HasCabin,
       CAST(SibSp + Parch + 1 AS INTEGER) AS FamilySize,
       CAST(SibSp + Parch + 1 = 1 AS INTEGER) AS IsAlone,
       CASE WHEN nullif(regexp_extract(Name, '([A-Za-z]+)\.', 1), '') IN ('Mr', 'Miss', 'Mrs', 'Master') THEN nullif(regexp_extract(Name, '([A-Za-z]+)\.', 1), '') ELSE 'Rare' END AS Title,
       coalesce(substr(Cabin, 1, 1), 'Unknown') AS Deck
FROM cur
