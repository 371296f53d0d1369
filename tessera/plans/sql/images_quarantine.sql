-- Images that are not valid 32x32 three-channel 8-bit images, with the first failing check.
SELECT image_id, reason FROM (SELECT image_id, CASE WHEN pixels IS NULL THEN 'null_pixels'
            WHEN NOT (height = 32 AND width = 32 AND channels = 3) THEN 'shape'
            WHEN len(pixels) <> height * width * channels THEN 'length'
            WHEN len(list_filter(pixels, lambda x: x IS NULL OR x < 0 OR x > 255)) > 0 THEN 'range' END AS reason FROM images) WHERE reason IS NOT NULL
