"""Reading the activity tables: one Parquet data set per table under a root folder.

Each table is read lazily; only its footer schema is touched here. Required columns
are checked before any column is referenced, because Spark SQL would otherwise
resolve a missing ``user`` column to the ``current_user()`` function. Ids that
arrive as text are converted leniently, and text times are parsed leniently.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergescope.functions.columns import lenient_long, lenient_timestamp

log = logging.getLogger(__name__)

# Columns the study reads from each table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "pull_request": ("id", "repo_id", "user_id", "agent", "created_at", "merged_at", "title", "body"),
    "pr_commit_details": ("pr_id", "commit_stats_additions", "commit_stats_deletions", "commit_stats_total", "filename"),
    "pr_commits": ("pr_id",),
    "pr_task_type": ("id", "type"),
    "repository": ("id", "stars", "forks"),
    "user_profile": ("id", "followers", "following"),
    "pr_reviews": ("pr_id", "user", "state"),
    "pr_timeline": ("pr_id", "event"),
    "related_issue": ("pr_id",),
    "pr_comments": ("pr_id", "body"),
}

# Inline review comments are used only when they carry both columns.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "pr_review_comments_v2": ("pr_id", "body"),
}

ALL_TABLES: tuple[str, ...] = tuple(REQUIRED_COLUMNS) + tuple(OPTIONAL_COLUMNS)

# Id columns converted to BIGINT and time columns parsed to TIMESTAMP on read.
ID_COLUMNS: dict[str, tuple[str, ...]] = {
    "pull_request": ("id", "repo_id", "user_id"),
    "pr_commit_details": ("pr_id",),
    "pr_commits": ("pr_id",),
    "pr_task_type": ("id",),
    "repository": ("id",),
    "user_profile": ("id",),
    "pr_reviews": ("pr_id",),
    "pr_timeline": ("pr_id",),
    "related_issue": ("pr_id",),
    "pr_comments": ("pr_id",),
    "pr_review_comments_v2": ("pr_id",),
}
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "pull_request": ("created_at", "merged_at", "closed_at"),
    "pr_timeline": ("created_at",),
    "pr_reviews": ("submitted_at",),
    "pr_comments": ("created_at",),
    "pr_review_comments_v2": ("created_at",),
    "pr_commits": ("committed_at",),
    "user_profile": ("created_at",),
}


class MissingInputError(ValueError):
    """A required table or column is absent."""


@dataclass(frozen=True)
class TableSource:
    """Where a table lives: ``<root>/<name>.parquet`` or ``<root>/<name>``."""

    root: str

    def candidates(self, name: str) -> list[str]:
        base = self.root.rstrip("/")
        return [f"{base}/{name}.parquet", f"{base}/{name}"]


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where one table is stored. Raises MissingInputError naming the table."""
    last_error: Exception | None = None
    for path in TableSource(root).candidates(name):
        try:
            spark.read.parquet(path)
            return path
        except AnalysisException as err:
            last_error = err
    raise MissingInputError(f"table {name!r} not found under {root!r}") from last_error


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table as stored. Raises MissingInputError naming the table."""
    return spark.read.parquet(table_path(spark, root, name))


def folder_state(spark: SparkSession, root: str) -> tuple:
    """Names, sizes and change times of the files under ``root``, to tell whether tables have changed."""
    found = []
    for pattern in (f"{root.rstrip('/')}/*", f"{root.rstrip('/')}/*/*"):
        path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
        for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []:
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def check_columns(df: DataFrame, name: str, required: tuple[str, ...]) -> list[str]:
    """Return the required columns that ``df`` lacks."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def coerce(df: DataFrame, name: str) -> DataFrame:
    """Convert id columns to BIGINT and time columns to TIMESTAMP, leniently.

    Columns already of the right type are left untouched, so Parquet pushdown on
    them still works.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    changed = False
    for c in df.columns:
        dtype = types[c]
        if c in ID_COLUMNS.get(name, ()) and not isinstance(dtype, T.LongType):
            exprs.append(lenient_long(F.col(c), dtype).alias(c))
            changed = True
        elif c in TIME_COLUMNS.get(name, ()) and not isinstance(dtype, T.TimestampType):
            exprs.append(lenient_timestamp(F.col(c), dtype).alias(c))
            changed = True
        else:
            exprs.append(F.col(c))
    return df.select(*exprs) if changed else df


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read, check and coerce one table."""
    df = read_raw(spark, root, name)
    required = REQUIRED_COLUMNS.get(name, ())
    missing = check_columns(df, name, required)
    if missing:
        raise MissingInputError(f"table {name!r} lacks required column(s): {', '.join(missing)}")
    return coerce(df, name)


def load_tables(spark: SparkSession, root: str, names: tuple[str, ...] | list[str] | None = None) -> dict[str, DataFrame]:
    """Read the activity tables from ``root`` and check their columns up front.

    The inline comment table is optional: when it is absent or lacks ``pr_id`` or
    ``body`` it is skipped with a warning and left out of the result.
    """
    wanted = list(names) if names is not None else list(ALL_TABLES)
    tables: dict[str, DataFrame] = {}
    for name in wanted:
        if name in OPTIONAL_COLUMNS:
            df = optional_table(spark, root, name)
            if df is not None:
                tables[name] = df
            continue
        tables[name] = load_table(spark, root, name)
    return tables


def optional_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Read an optional table, or return None with a warning when it is unusable."""
    try:
        df = read_raw(spark, root, name)
    except MissingInputError:
        log.warning("optional table %s is missing; skipped", name)
        return None
    missing = check_columns(df, name, OPTIONAL_COLUMNS[name])
    if missing:
        log.warning("table %s lacks %s; skipped", name, ", ".join(missing))
        return None
    return coerce(df, name)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its total row count, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
