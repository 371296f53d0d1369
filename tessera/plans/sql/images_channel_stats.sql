-- Per-channel mean and population std of scaled values over valid training images.
WITH v AS (SELECT * FROM images WHERE (CASE WHEN pixels IS NULL THEN 'null_pixels'
            WHEN NOT (height = 32 AND width = 32 AND channels = 3) THEN 'shape'
            WHEN len(pixels) <> height * width * channels THEN 'length'
            WHEN len(list_filter(pixels, lambda x: x IS NULL OR x < 0 OR x > 255)) > 0 THEN 'range' END) IS NULL AND split = 'train'),
     px AS (SELECT unnest(pixels) AS x, unnest(range(len(pixels))) AS i FROM v)
SELECT CAST(i % 3 AS INTEGER) AS channel, avg(x / 255.0) AS mean, stddev_pop(x / 255.0) AS std, count(*) AS values
FROM px GROUP BY 1
