"""vitrine: a PySpark engine that turns a shop catalog into training sets, classifiers and reports.

The package is organised the way a Spark job is read:

* ``sources``   -- reading and writing the catalog's inputs and outputs (parquet tables, CSV, JDBC,
                   photo archives).
* ``functions`` -- ``Column -> Column`` building blocks (text cleaning, tokenizing, class scores) and
                   the small per-row helpers that run inside Arrow batches (entity decoding, PNG).
* ``operators`` -- ``DataFrame -> DataFrame`` steps: catalog assembly, splits, vocabulary, batching,
                   metrics, run history, photos and models.
* ``plans``     -- end-to-end jobs over a folder of tables, each a function ``(spark, root)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
