-- Count, mean, sample std, min, interpolated quartiles and max of the numeric columns.
WITH cur AS (
    SELECT * FROM passengers
    QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC) = 1
), long AS (
    SELECT 'PassengerId' AS column_name, CAST(PassengerId AS DOUBLE) AS v FROM cur
    UNION ALL SELECT 'Survived', CAST(Survived AS DOUBLE) FROM cur
    UNION ALL SELECT 'Pclass', CAST(Pclass AS DOUBLE) FROM cur
    UNION ALL SELECT 'Age', Age FROM cur
    UNION ALL SELECT 'SibSp', CAST(SibSp AS DOUBLE) FROM cur
    UNION ALL SELECT 'Parch', CAST(Parch AS DOUBLE) FROM cur
    UNION ALL SELECT 'Fare', Fare FROM cur
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY column_name
