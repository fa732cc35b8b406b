"""What was known about earlier outcomes at the moment a row was created.

A record counts once it is decided, so a value at a row's creation may only use decisions
strictly before it. Creations and decisions of every key are put into one order, along
which decisions are summed up. The order is dealt out in ranges, which split a key with a
large share of the rows (see ``mergescope.operators.ordering``); what stood before a key's
first event is then taken off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergescope.operators.ordering import assign_positions
from mergescope.operators.rollups import broadcast_if_small
from mergescope.session import ensure_checkpoint_dir


def known_outcomes(rows: DataFrame, keys: dict[str, str], created: str, decided: str, success: str) -> DataFrame:
    """Add ``<name>_known_prs`` and ``<name>_known_merge_rate`` for each ``name -> key column``.

    They are the number of other rows with the same key that were decided strictly before
    this row was created, and the share of those with ``success`` (a flag); null if there
    are none. A null key or creation time gives 0 and null. Repeated rows count each.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    numbered = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    by_key = numbered.select("_row", F.col(created).alias("created"), F.col(decided).alias("decided"), F.col(success).cast("int").alias("success"),
                             F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(key).cast("string").alias("key")) for name, key in keys.items()])).alias("of"))
    by_key = by_key.where("of.key IS NOT NULL")
    # At the same time, creations come first: they don't know of decisions made just then.
    own = F.coalesce(F.col("decided") < F.col("created"), F.lit(False)).cast("int")
    creations = by_key.where("created IS NOT NULL").select("of.name", "of.key", F.col("created").alias("at"), F.lit(0).alias("n"), F.lit(0).alias("m"), "_row",
                                                           own.alias("own_n"), (own * F.col("success")).alias("own_m"))
    none = F.lit(None)
    decisions = by_key.where("decided IS NOT NULL").select("of.name", "of.key", F.col("decided").alias("at"), F.lit(1).alias("n"), F.col("success").alias("m"),
                                                           none.cast("bigint").alias("_row"), none.cast("int").alias("own_n"), none.cast("int").alias("own_m"))
    order = [F.col("name"), F.col("key"), F.col("at"), F.col("n")]
    summed = assign_positions(creations.union(decisions), order, prefix_sums={"n_before": F.col("n"), "m_before": F.col("m")})
    starts, hint = broadcast_if_small(summed.groupBy("name", "key").agg(F.min("n_before").alias("n_start"), F.min("m_before").alias("m_start")))
    known = summed.where("_row IS NOT NULL").join(hint(starts), ["name", "key"]).select(
        "_row", "name", (F.col("n_before") - F.col("n_start") - F.col("own_n")).cast("bigint").alias("n"),
        (F.col("m_before") - F.col("m_start") - F.col("own_m")).cast("bigint").alias("m"))
    per_row = known.groupBy("_row").agg(*[F.max(F.when(F.col("name") == name, F.col(c))).alias(f"_{name}_{c}") for name in keys for c in "nm"])
    added = []
    for name in keys:
        added += [F.coalesce(F.col(f"_{name}_n"), F.lit(0)).cast("bigint").alias(f"{name}_known_prs"),
                  F.try_divide(F.col(f"_{name}_m").cast("double"), F.col(f"_{name}_n").cast("double")).alias(f"{name}_known_merge_rate")]
    return numbered.join(per_row, "_row", "left").select(*rows.columns, *added)
