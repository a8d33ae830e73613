"""Join helpers that keep skewed and NULL keys from piling into one task.

* :func:`left_lookup` is a left equi-join that spreads rows with a NULL key
  over the shuffle partitions instead of hashing them all to one; they can
  never match and come out with NULL lookup columns.
* :func:`hot_lookup` is an inner equi-join in which keys that hold a large share
  of the rows are looked up where the rows are.

Which side to broadcast is left to Spark's adaptive execution, which decides
from sizes measured at run time (see :mod:`salesmart.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    right_cols: dict[str, str],
    split_null_keys: bool = True,
    dealt_by: str | None = None,
) -> DataFrame:
    """Left equi-join ``left.left_key = right.right_key`` adding renamed right columns.

    ``right_cols`` maps output name -> right column name.  A key matching k
    right rows yields k rows; no match or a NULL key keeps the left row with
    NULLs.

    NULL keys can never match, but hashed as they are they would all land in
    one shuffle partition.  So the join runs on ``coalesce(key, hash(row))``
    with ``key IS NOT NULL`` as an extra condition: NULL-keyed rows spread
    over the partitions by their content, still match nothing, and the left
    input is read once.  ``split_null_keys=False`` joins on the key as it is,
    for small lookups that Spark broadcasts once it has measured them.

    ``dealt_by`` keeps the column that the join deals rows by, which a row's other
    columns determine, under this name: grouping by it too needs no further shuffle.
    """
    r = right.select(
        F.col(right_key).alias("__rk"),
        *[F.col(src).alias(out) for out, src in right_cols.items()],
    )
    if not split_null_keys:
        return left.join(r, left[left_key] == r["__rk"], "left").drop("__rk")
    spread = F.xxhash64(*[F.col(c) for c in left.columns])
    keyed = left.withColumn("__lk", F.coalesce(F.col(left_key), spread))
    cond = (keyed["__lk"] == r["__rk"]) & keyed[left_key].isNotNull()
    joined = keyed.join(r, cond, "left").drop("__rk")
    return joined.withColumnRenamed("__lk", dealt_by) if dealt_by else joined.drop("__lk")


# Fewer keys than this can each hold more than a thousandth of all rows.
MOST_HOT_KEYS = 1_000


def hot_lookup(left: DataFrame, right: DataFrame, key: str, counted: DataFrame | None = None) -> DataFrame:
    """Inner equi-join of ``left`` with ``right``, which has one or a few rows per ``key``.

    Keys of more than a thousandth of all rows, of which there are fewer than a
    thousand, are broadcast, so a best seller's sales never meet in one task.  The
    other rows join by key.  The keys are counted in ``counted``, a cheaper table with
    the same keys about as often, or in ``left`` itself, which is then read twice more.
    """
    counted = left if counted is None else counted
    counts = counted.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    total = counted.count()
    frequent = counts.where(F.col("__rows") * MOST_HOT_KEYS > total).select(key)
    values = [c for c in right.columns if c != key]
    hot = right.join(F.broadcast(frequent), key).select(key, F.struct(*values).alias("__hot"))
    marked = left.join(F.broadcast(hot), key, "left")
    # Rows already answered take a second key of their own, which spreads them.
    rest = right.select(F.col(key).alias("__key"), F.lit(0).cast("long").alias("__deal"), F.struct(*values).alias("__cold"))
    deal = F.when(F.col("__hot").isNull(), F.lit(0)).otherwise(F.xxhash64(*left.columns))
    joined = marked.withColumn("__own", deal).join(
        rest, (F.col(key) == F.col("__key")) & (F.col("__own") == F.col("__deal")), "left"
    )
    found = joined.withColumn("__found", F.coalesce("__hot", "__cold")).where("__found IS NOT NULL")
    return found.select(*left.columns, *[F.col("__found")[v].alias(v) for v in values])
