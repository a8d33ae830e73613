"""Price periods of tracks, and how often their sales are shuffled for them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from salesmart.operators.runs import numbered_runs
from salesmart.plans.prices import track_price_periods

LINES = "InvoiceLineId bigint, InvoiceId bigint, TrackId bigint, UnitPrice decimal(10,2), Quantity bigint"


def test_periods_run_on_over_months_and_repeated_rows_count_once(spark):
    days = {1: datetime(2024, 1, 5), 2: datetime(2024, 1, 9), 3: datetime(2024, 3, 1), 4: datetime(2024, 3, 2), 5: datetime(2024, 6, 1)}
    prices = {1: "0.99", 2: "1.29", 3: "1.29", 4: "0.99", 5: "0.99"}
    lines = spark.createDataFrame([(i, i, 7, p, 2) for i, p in prices.items()], LINES.replace("decimal(10,2)", "string"))
    lines = lines.withColumn("UnitPrice", F.col("UnitPrice").cast("decimal(10,2)"))
    unknown = lines.limit(1).withColumn("InvoiceId", F.lit(None).cast("long"))
    invoices = spark.createDataFrame([*days.items(), (1, days[1]), (6, None)], "InvoiceId bigint, InvoiceDate timestamp_ntz")
    rows = track_price_periods(lines.union(lines).union(unknown), invoices).orderBy("Period").collect()
    assert [(r.Period, str(r.UnitPrice), r.FirstSale, r.LastSale, r.Sales, r.Units) for r in rows] == [
        (1, "0.99", days[1], days[1], 1, 2), (2, "1.29", days[2], days[3], 2, 4), (3, "0.99", days[4], days[5], 2, 4),
    ]


def test_runs_shuffle_the_rows_only_for_their_blocks(spark):
    rows = spark.range(100).selectExpr("id % 3 AS series", "id AS place", "id % 7 AS price")
    runs = numbered_runs(rows, "series", F.expr("place div 10"), ["place"], "price", lambda before, own: before != own)
    plan = runs._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(series" in line]
    assert len(shuffles) <= 3, plan
