"""Set-based keyed upsert and gap-free numbering.

Plain Parquet has no ``MERGE INTO``; a merge here is a full outer join of the
stored table with the last incoming row per key, written by the caller to a new
location (see :class:`eodlake.sources.store.Store`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHANGE_INSERTED = "inserted"
CHANGE_UPDATED = "updated"
CHANGE_UNTOUCHED = "untouched"


def last_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row of each key by ``order``; NULL keys group together.

    An aggregate (``max_by``) rather than a window, so rows are combined
    map-side before the shuffle and a hot key never lands whole in one task.
    """
    values = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))
    return (df.groupBy(*keys).agg(picked.alias("_last"))
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values]))


def keyed_merge(stored: DataFrame, incoming: DataFrame, keys: list[str], update_cols: list[str],
                insert_defaults: dict[str, Column] | None = None) -> DataFrame:
    """Upsert ``incoming`` (one row per key) into ``stored``, NULL keys matching NULL.

    Matched rows take the incoming values of ``update_cols`` even when NULL and keep
    every other stored column; unmatched incoming rows are inserted with
    ``insert_defaults`` for columns they lack. A ``change`` column tags each row.
    Every stored row of a matched key is updated, so stored repeats stay repeated.
    """
    insert_defaults = insert_defaults or {}
    s = stored.withColumn("_stored", F.lit(True)).alias("s")
    i = incoming.withColumn("_incoming", F.lit(True)).alias("i")
    on = reduce(lambda a, b: a & b, [F.col(f"s.{k}").eqNullSafe(F.col(f"i.{k}")) for k in keys])
    joined = s.join(i, on, "full_outer")
    matched = F.col("s._stored").isNotNull() & F.col("i._incoming").isNotNull()
    only_incoming = F.col("s._stored").isNull()
    out_cols = []
    for c in stored.columns:
        if c in keys:
            out_cols.append(F.when(only_incoming, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        elif c in update_cols:
            out_cols.append(F.when(F.col("i._incoming").isNotNull(), F.col(f"i.{c}"))
                            .otherwise(F.col(f"s.{c}")).alias(c))
        elif c in insert_defaults:
            out_cols.append(F.when(only_incoming, insert_defaults[c]).otherwise(F.col(f"s.{c}")).alias(c))
        elif c in incoming.columns:
            out_cols.append(F.when(only_incoming, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out_cols.append(F.when(only_incoming, F.lit(None)).otherwise(F.col(f"s.{c}")).alias(c))
    change = (F.when(only_incoming, F.lit(CHANGE_INSERTED))
              .when(matched, F.lit(CHANGE_UPDATED))
              .otherwise(F.lit(CHANGE_UNTOUCHED)))
    return joined.select(*out_cols, change.alias("change"))


def number_rows(df: DataFrame, order: list[str], start: Column | int = 0, name: str = "row_no") -> DataFrame:
    """Number rows start+1, start+2, ... in ``order`` without sending all rows to one task.

    Rows are range-partitioned on ``order``, numbered within each partition, and
    shifted by the sizes of the partitions before them. Only one count per
    partition is ever gathered. The partitioned frame is checkpointed first so that
    both passes see the same range boundaries.
    """
    ranged = (df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))))
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", F.coalesce(
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (start_col + F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))
