-- First-class passengers with a known age and a title outside Mr, Miss, Mrs, Master (or none).
WITH cur AS (
    SELECT * FROM passengers
    QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC) = 1
), t AS (SELECT *, nullif(regexp_extract(Name, '([A-Za-z]+)\.', 1), '') AS Title FROM cur)
SELECT PassengerId, Name, Age, Title FROM t
WHERE Pclass = 1 AND Age IS NOT NULL AND (Title IS NULL OR Title NOT IN ('Mr', 'Miss', 'Mrs', 'Master'))
