-- Class name of every image label.
SELECT image_id, label,
       CASE WHEN label BETWEEN 0 AND 9 THEN
            ['avion', 'auto', 'pajaro', 'gato', 'ciervo', 'perro', 'rana', 'caballo', 'barco', 'camion'][label + 1] END AS label_name
FROM images
