-- Most frequent port under the first-seen and smallest-value tie rules.
WITH cur AS (
    SELECT * FROM passengers
    QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC) = 1
), ports AS (
    SELECT Embarked, count(*) AS cnt, min(PassengerId) AS first_seen FROM cur
    WHERE Embarked IS NOT NULL GROUP BY Embarked
), first_port AS (
    SELECT Embarked, cnt FROM ports ORDER BY cnt DESC, first_seen ASC LIMIT 1
), small_port AS (
    SELECT Embarked, cnt FROM ports ORDER BY cnt DESC, Embarked ASC LIMIT 1
), rules(rule) AS (VALUES ('first_seen'), ('smallest'))
SELECT r.rule, coalesce(f.Embarked, s.Embarked) AS port, coalesce(f.cnt, s.cnt) AS count
FROM rules r
LEFT JOIN first_port f ON r.rule = 'first_seen'
LEFT JOIN small_port s ON r.rule = 'smallest'
