"""mergescope: a Spark-native study of what predicts whether a pull request gets merged.

The package turns eleven pull-request activity tables into one feature row per pull
request (roll-ups, lookups, repository history, rate encodings, text statistics and
comment sentiment), evaluates classifiers with stratified and agent-grouped folds by
exact ROC-AUC, and explains the fitted boosters, all as Spark DataFrame jobs.

Layout:

* ``sources``   - reading the activity tables, writing reports and feature tables.
* ``functions`` - column expressions (lenient casts, text statistics, calendar fields).
* ``operators`` - DataFrame -> DataFrame building blocks that take column names.
* ``plans``     - runnable jobs of the form ``job(spark, root) -> DataFrame``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
