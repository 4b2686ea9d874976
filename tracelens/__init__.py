"""tracelens: turn messy IoT execution traces into evaluated models on Spark.

The package is a set of functions that take and return Spark DataFrames, so
they chain with ``DataFrame.transform``:

* ``sources``   - reading tables, CSV, text and LIBSVM data, local frames,
  and writing CSV folders.
* ``functions`` - column expressions (keyed hashing, parsing, rounding).
* ``operators`` - schema merging, imputation, splits, duplicate analysis,
  label-conflict resolution, profiling, bag and text operators, model
  fitting/scoring and evaluation.
* ``plans``     - end-to-end jobs over named tables in a data folder.
* ``streaming`` - Structured Streaming jobs over landing folders.

The caller owns the SparkSession; nothing here changes its settings.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
