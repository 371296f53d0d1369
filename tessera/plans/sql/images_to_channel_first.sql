-- Channel-first reordering of valid images.
SELECT image_id, list_transform(range(3072), lambda k: pixels[(k % 1024) * 3 + k // 1024 + 1]) AS pixels_chw
FROM images WHERE (CASE WHEN pixels IS NULL THEN 'null_pixels'
            WHEN NOT (height = 32 AND width = 32 AND channels = 3) THEN 'shape'
            WHEN len(pixels) <> height * width * channels THEN 'length'
            WHEN len(list_filter(pixels, lambda x: x IS NULL OR x < 0 OR x > 255)) > 0 THEN 'range' END) IS NULL
