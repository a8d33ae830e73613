"""Give rows what is known of their group, however large single groups are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table of at most this many narrow rows is broadcast whole.
SMALL_TABLE = 100_000
# Fewer groups than this can each hold more than a thousandth of all rows.
LARGE_GROUPS = 1_000


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str = "group_size") -> DataFrame:
    """Left join of ``rows`` with ``groups``, which has one narrow row per key.

    ``size`` counts a group's rows.  ``groups`` is read several times and should
    be a stored table.  A small table is broadcast.  Of a larger one only the
    groups with over a thousandth of all rows are, of which there are fewer than
    a thousand; their rows are dealt out evenly, and the others join by key.
    """
    count, total = groups.agg(F.count(F.lit(1)), F.sum(size)).first()
    if count <= SMALL_TABLE:
        return rows.join(F.broadcast(groups), key, "left")
    limit = total // LARGE_GROUPS
    values = [c for c in groups.columns if c != key]
    large = groups.where(F.col(size) > limit).select(key, F.struct(*values).alias("_large"))
    small = groups.where(F.col(size) <= limit).select(key, F.lit(0).cast("long").alias("_deal"), F.struct(*values).alias("_small"))
    dealt = rows.join(F.broadcast(large), key, "left").withColumn(
        "_deal", F.when(F.col("_large").isNotNull(), F.xxhash64(*rows.columns)).otherwise(0)
    )
    found = dealt.join(small, [key, "_deal"], "left").withColumn("_group", F.coalesce("_large", "_small"))
    return found.select(*rows.columns, *[F.col("_group")[v].alias(v) for v in values])


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not in ``dropped``, a stored table of one column.

    Rows with a null key stay.  A small table is broadcast, so ``rows`` stay
    where they are.
    """
    small = dropped.count() <= SMALL_TABLE
    return rows.join(F.broadcast(dropped) if small else dropped, key, "left_anti")
