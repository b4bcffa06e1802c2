"""quarry: DataFrame jobs for cleaning, reporting, modelling and inference on Spark.

The package is organised by layer:

* ``quarry.sources``   -- table readers (with file position), text decoding, archive members, sinks
* ``quarry.functions`` -- reusable column expressions (parsing, validation, text tokens, vectors)
* ``quarry.operators`` -- DataFrame-to-DataFrame operators (dedup, quantiles, splits, k-means, TF-IDF, ...)
* ``quarry.plans``     -- the domain jobs built from those operators (shop ETL, indicators, passengers, ...)
* ``quarry.streaming`` -- Structured Streaming versions of the incremental jobs

Every job takes a ``SparkSession`` and the folder that holds the input Parquet tables and returns a
lazy ``DataFrame``; ``quarry.jobs.JOBS`` lists them by name.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
