-- Population z-scores after age imputation; nulls skipped in the fit, std 0 gives 0.
WITH cur AS (
    SELECT * FROM passengers
    QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC) = 1
), meds AS (
    SELECT Pclass, Sex, median(Age) AS median_age FROM cur GROUP BY Pclass, Sex
), filled AS (
    SELECT c.PassengerId, coalesce(c.Age, m.median_age) AS Age, c.Fare,
           CAST(c.SibSp AS DOUBLE) AS SibSp, CAST(c.Parch AS DOUBLE) AS Parch,
           CAST(c.SibSp + c.Parch + 1 AS DOUBLE) AS FamilySize
    FROM cur c LEFT JOIN meds m ON c.Pclass = m.Pclass AND c.Sex = m.Sex
), s AS (
    SELECT avg(Age) ma, stddev_pop(Age) sa, avg(Fare) mf, stddev_pop(Fare) sf,
           avg(SibSp) ms, stddev_pop(SibSp) ss, avg(Parch) mp, stddev_pop(Parch) sp,
           avg(FamilySize) mz, stddev_pop(FamilySize) sz
    FROM filled
)
SELECT PassengerId,
       CASE WHEN sa = 0 THEN CASE WHEN Age IS NOT NULL THEN 0.0 END ELSE (Age - ma) / sa END AS Age_z,
       CASE WHEN sf = 0 THEN CASE WHEN Fare IS NOT NULL THEN 0.0 END ELSE (Fare - mf) / sf END AS Fare_z,
       CASE WHEN ss = 0 THEN CASE WHEN SibSp IS NOT NULL THEN 0.0 END ELSE (SibSp - ms) / ss END AS SibSp_z,
       CASE WHEN sp = 0 THEN CASE WHEN Parch IS NOT NULL THEN 0.0 END ELSE (Parch - mp) / sp END AS Parch_z,
       CASE WHEN sz = 0 THEN CASE WHEN FamilySize IS NOT NULL THEN 0.0 END ELSE (FamilySize - mz) / sz END AS FamilySize_z
FROM filled, s
