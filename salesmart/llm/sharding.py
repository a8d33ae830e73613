"""Cut documents, in key order, into contiguous shards of nearly equal bytes.

Rows are dealt to partitions by ranges of their key.  Each partition's total gives the
bytes before its first row; a running sum within it then gives those before every row.
The shards are cut where the sum passes equal targets, so only sizes travel, and each
document lies in the shard that holds its middle byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.llm.shared import stored

# Rows of one partition, each a few numbers wide.
PART_ROWS = 500_000
# What a stored document takes besides its text, such as its key or length.
OVERHEAD = 8


def _sized(key: str, text: str, overhead: int) -> list[Column]:
    """Key, digest and size of a row: also the order in which rows are placed."""
    known = F.coalesce(F.col(text), F.lit(""))
    size = F.octet_length(known) + F.lit(overhead).cast("long")
    return [F.col(key), F.crc32(known).alias("text_crc32"), size.alias("size")]


def balanced_shards(
    documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text", overhead: int = OVERHEAD
) -> DataFrame:
    """Per row: ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shards follow each other in key order, null keys first; rows with one key are
    ordered by their text's CRC-32 and size.  ``size`` is the text's bytes in UTF-8
    plus ``overhead``; a null text has none.  ``slot`` counts a shard's rows from 0.
    A shard's bytes differ from the target by at most the documents at its two ends,
    so a document larger than a target can leave shards beside it empty.  Repeated
    rows are placed one by one; other columns are ignored; an empty table gives an
    empty result.
    """
    sizes = stored(documents.select(*_sized(key, text, overhead)), "document-sizes")
    parts = max(sizes.sparkSession.sparkContext.defaultParallelism, sizes.count() // PART_ROWS)
    # The row's own number parts even rows that are alike in everything else.
    order = [key, "text_crc32", "size", "copy"]
    dealt = stored(
        sizes.withColumn("copy", F.monotonically_increasing_id())
        .repartitionByRange(parts, *order)
        .withColumn("part", F.spark_partition_id()),
        "dealt-sizes",
    )
    totals = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before, every = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(every).alias("total"),
    )
    within = Window.partitionBy("part").orderBy(*order)
    start = F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    middle = 2 * start.cast("decimal(25,0)") + F.col("size")
    placed = stored(
        dealt.join(F.broadcast(offsets), "part").select(
            key,
            "size",
            "text_crc32",
            F.least(F.floor(middle * shards / (2 * F.greatest("total", F.lit(1)))), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(within) - 1).alias("place"),
        ),
        "placed-sizes",
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    slots = placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("place") - F.col("first"))
    return slots.select(key, "size", "text_crc32", "shard", "slot")


def write_shards(
    documents: DataFrame, placed: DataFrame, folder: str, key: str = "doc_id", text: str = "text", overhead: int = OVERHEAD
) -> None:
    """Write whole rows to ``folder``, one subfolder ``shard=N`` for each shard.

    ``placed`` is the stored result of :func:`balanced_shards` for the same rows.  As
    shards are contiguous, their first rows tell where every row goes, without a join.
    Rows alike in key and text stay together, in the last of the shards that they reach.
    """
    mark = F.struct(key, "text_crc32", "size")
    cuts = placed.groupBy("shard").agg(F.min(mark).alias("first")).orderBy("shard").collect()
    own = F.struct(*_sized(key, text, overhead))
    shard = F.lit(cuts[0].shard if cuts else 0)
    for cut in cuts[1:]:
        values = [F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(cut.first, placed.select(mark.alias("m")).schema[0].dataType, strict=True)]
        shard = F.when(own >= F.struct(*values), cut.shard).otherwise(shard)
    documents.withColumn("shard", shard).repartitionByRange("shard", key).write.partitionBy("shard").parquet(folder)
