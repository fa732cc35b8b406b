"""Writing reports and the feature table.

* ``write_csv``: a report as CSV with a header and no index column. Reports are
  small (one row per model, feature or agent), so they are written as one file.
* ``write_json_record``: the run record, one UTF-8 JSON object with nulls kept.
* ``write_feature_table``: the feature table as a new version, in folders by a hash bucket
  of the pull request id; readers take the newest complete version, so replacing a table is
  atomic, and a job that looks up some pull requests reads only their buckets.

Reports go to folders that don't exist yet: nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergescope.sources import tables

ID_BUCKETS = 16


def id_bucket(id_column: str = "id") -> Column:
    """The folder of a feature table that holds a pull request."""
    return F.pmod(F.xxhash64(id_column), F.lit(ID_BUCKETS)).cast("int")


def write_csv(df: DataFrame, path: str) -> str:
    """Write a small report as one CSV file (with header) under ``path``."""
    df.coalesce(1).write.option("header", True).csv(path)
    return path


def write_json_record(df: DataFrame, path: str) -> str:
    """Write a one-row record as UTF-8 JSON, keeping NULL fields."""
    (df.coalesce(1).write.option("ignoreNullFields", False).option("encoding", "UTF-8")
     .json(path))
    return path


def write_feature_table(frame: DataFrame, path: str, task_columns: dict[str, str]) -> int:
    """Write ``frame`` as the next version of the table at ``path``; return the version.

    The task indicator list (feature name, stored column, position) is written first, so
    that every version has one; a reader can rebuild the feature sets from it without
    recomputing the vocabulary. Folders are named by ``id_bucket``, as a text in a folder
    name can change, such as an agent called "007".
    """
    spark = frame.sparkSession
    version = max(tables.complete_batches(spark, path), default=-1) + 1
    features = spark.createDataFrame([(f, c, i) for i, (f, c) in enumerate(task_columns.items())],
                                     "feature string, column string, position int")
    tables.write_batch(features.coalesce(1), f"{path.rstrip('/')}/task-features/of-{version}", 0)
    # A table without rows has no file in any bucket, so the columns are stored for themselves.
    tables.write_batch(frame.limit(0), f"{path.rstrip('/')}/columns/of-{version}", 0)
    bucketed = frame.withColumn("id_bucket", id_bucket()).hint("rebalance", "id_bucket")
    tables.write_batch(bucketed, path, version, ("id_bucket",))
    return version


def read_feature_table(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, str]]:
    """The newest complete version of a feature table, and the stored column of each task feature."""
    versions = tables.complete_batches(spark, path)
    if not versions:
        raise FileNotFoundError(f"no feature table under {path}")
    features, columns = (tables.latest(spark, f"{path.rstrip('/')}/{part}/of-{max(versions)}") for part in ("task-features", "columns"))
    schema = columns.schema.add("id_bucket", "integer")
    return (spark.read.schema(schema).parquet(versions[max(versions)]),
            {r["feature"]: r["column"] for r in features.orderBy("position").collect()})
