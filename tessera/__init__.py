"""tessera: machine-learning data preparation and classifier evaluation as Spark jobs.

The package is split by role:

* ``sources``   -- reading and writing tables (Parquet, header CSV with quarantine, run bundles).
* ``functions`` -- ``Column -> Column`` building blocks (flags, titles, tokens, seeded draws, array maths).
* ``operators`` -- ``DataFrame -> DataFrame`` operators (dedup, imputation, encoding, text, noise,
  splits, images, metrics, training logs, models).
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)`` that reads the input tables
  and returns its result ``DataFrame``.
* ``streaming`` -- Structured Streaming versions of the ingest, upsert and monitoring jobs.
"""

__version__ = "0.1.0"
