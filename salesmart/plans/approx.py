"""Approximate aggregates for reports that must stay cheap at any scale.

* Distinct customers per album: one HyperLogLog sketch per track, built
  map-side, merged per album after a track-sized join; sketches are small and
  fixed in size, so neither a hit track nor a huge album grows any task.
* Invoice-total percentiles: Spark's mergeable quantile summary.
* Heavy-hitter tracks: Misra-Gries summaries of k counters per partition,
  merged by summing; each partition sends at most k rows, and every estimate
  is at most U/(k+1) below the truth.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# log2 of the HLL register count: 2^14 registers give about 0.8% standard error.
HLL_LG_K = 14

# The per-partition summary functions below run in Python workers; pickling
# this module by value ships them without installing the package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distinct_customers_per_album(fact: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Estimated distinct customers per album title (NULL title included)."""
    per_track = fact.where(F.col("TrackId").isNotNull()).groupBy("TrackId").agg(
        F.hll_sketch_agg("Customer_CustomerId", HLL_LG_K).alias("sketch")
    )
    labelled = per_track.join(dim_track.select("TrackId", "Album"), "TrackId", "inner")
    merged = labelled.groupBy(F.col("Album").alias("AlbumName")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return merged.select(
        "AlbumName",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint").alias(
            "CustomersEstimate"
        ),
    )


def approx_invoice_total_quantiles(
    invoice: DataFrame, percentiles=PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of the Total of distinct invoice rows (rank error ~ n/accuracy)."""
    totals = invoice.distinct().select("Total").where(F.col("Total").isNotNull())
    ps = list(percentiles)
    agg = totals.agg(F.percentile_approx("Total", ps, accuracy).alias("v"))
    rows = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("v").alias("q"))
    out = agg.select(F.explode(F.coalesce(rows, F.arrays_zip(
        F.array(*[F.lit(p) for p in ps]).alias("p"),
        F.array_repeat(F.lit(None).cast(T.DecimalType(10, 2)), len(ps)).alias("q"),
    ))).alias("r"))
    return out.select(
        F.col("r.p").cast("double").alias("percentile"),
        F.col("r.q").cast(T.DecimalType(10, 2)).alias("TotalAtPercentile"),
    )


def _misra_gries(k: int):
    def summarize(batches):
        acc: pd.Series | None = None
        for b in batches:
            b = b.dropna(subset=["TrackId", "Quantity"])
            if b.empty:
                continue
            s = b.groupby("TrackId")["Quantity"].sum()
            acc = s if acc is None else acc.add(s, fill_value=0)
            if len(acc) > 4 * k:
                acc = _reduce(acc, k)
        if acc is not None and len(acc) > 0:
            acc = _reduce(acc, k)
            yield pd.DataFrame({"TrackId": acc.index.astype("int64"),
                                "Units": acc.values.astype("int64")})

    return summarize


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count from all."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def approx_top_tracks(
    invoice_line: DataFrame, k: int = 2000, report_share: float = 0.0075
) -> DataFrame:
    """Tracks whose units sold are at least about ``report_share`` of all units.

    Each estimate is at most U/(k+1) below the true units (U = all units), so
    with k = 2000 every track with 1% of U is reported, none under 0.5% is,
    and every estimate is within 0.05% of U.
    """
    lines = invoice_line.select("TrackId", "Quantity").where(
        F.col("TrackId").isNotNull() & F.col("Quantity").isNotNull()
    )
    schema = "TrackId long, Units long"
    local = lines.mapInPandas(_misra_gries(k), schema)
    # Summing the partition summaries keeps every estimate within U/(k+1) below
    # the truth, since each partition's error is bounded by its own mass/(k+1).
    merged = local.groupBy("TrackId").agg(F.sum("Units").alias("EstimatedUnits"))
    total = lines.agg(F.sum("Quantity").cast("double")).scalar()
    return merged.where(F.col("EstimatedUnits") >= total * report_share).select(
        "TrackId", F.col("EstimatedUnits").cast("bigint").alias("EstimatedUnits")
    )
