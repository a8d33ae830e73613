"""Number the runs of a series: stretches of neighbouring rows that belong together.

One series can hold a large share of all rows, so no window spans a whole series.
It is cut into blocks along its order, such as months, and runs are counted within them.
A table of one row per block compares each block's first row with the last row of the
block before, and tells by how many earlier runs the block's numbers are shifted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered_runs(
    rows: DataFrame,
    series: str,
    block: Column,
    order: Sequence[str],
    value: str,
    breaks: Callable[[Column, Column], Column],
    out: str = "run",
) -> DataFrame:
    """Add ``out``: 1, 2, 3 ... for the runs of each series.

    ``block`` must not fall as ``order`` rises.  A row begins a new run if
    ``breaks(value of the row before, own value)`` holds; a series' first row always
    does.  ``value`` must not be null.  ``rows`` is read twice.
    """
    cut = rows.withColumn("_block", block)
    within = Window.partitionBy(series, "_block").orderBy(*order)
    prior = cut.withColumn("_prior", F.lag(value).over(within))
    inner = F.when(F.col("_prior").isNotNull() & breaks(F.col("_prior"), F.col(value)), 1).otherwise(0)
    begun = prior.withColumn("_local", F.sum(inner).over(within))
    # The windows left each block in one place, so its summary needs no further shuffle.
    ends = begun.groupBy(series, "_block").agg(
        F.max(F.when(F.col("_prior").isNull(), F.col(value))).alias("_first"),
        F.max_by(value, F.struct(*order)).alias("_last"),
        F.max("_local").alias("_inner"),
    )
    blocks = Window.partitionBy(series).orderBy("_block")
    ends = ends.withColumn("_before", F.lag("_last").over(blocks))
    starts = F.when(F.col("_before").isNull() | breaks(F.col("_before"), F.col("_first")), 1).otherwise(0)
    ends = ends.withColumn("_starts", starts)
    shift = F.sum(F.col("_inner") + F.col("_starts")).over(blocks) - F.col("_inner")
    numbered = begun.join(ends.select(series, "_block", shift.alias("_shift")), [series, "_block"])
    return numbered.withColumn(out, F.col("_local") + F.col("_shift")).select(*rows.columns, out)
