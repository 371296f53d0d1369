"""Named jobs. Each takes ``(spark, data_dir)``, reads its tables there and returns a DataFrame."""
