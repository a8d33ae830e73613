"""Each track's price history, told from what it sold for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.runs import numbered_runs
from salesmart.session import kept


def track_price_periods(invoice_line: DataFrame, invoice: DataFrame) -> DataFrame:
    """For each track, its runs of neighbouring sales at one price, numbered in order.

    Sales are distinct dated lines with a track and a price, ordered by date and line
    id.  A price that returns later begins a new period.  A hit track's sales are cut
    by month, so they are never ordered in one task.
    """
    # Dealt by invoice first, rows are made distinct and joined where they are.
    dates = invoice.where("InvoiceDate IS NOT NULL").select("InvoiceId", "InvoiceDate").repartition("InvoiceId").distinct()
    lines = invoice_line.where("InvoiceId IS NOT NULL AND TrackId IS NOT NULL AND UnitPrice IS NOT NULL").repartition("InvoiceId").distinct()
    sales = kept(lines.join(dates, "InvoiceId").drop("InvoiceId"), "priced-sales")
    month = F.trunc("InvoiceDate", "month")
    runs = numbered_runs(sales, "TrackId", month, ["InvoiceDate", "InvoiceLineId"], "UnitPrice", lambda before, own: before != own, "Period")
    return runs.groupBy("TrackId", F.col("Period").cast("bigint").alias("Period")).agg(
        F.first("UnitPrice").alias("UnitPrice"),
        F.min("InvoiceDate").alias("FirstSale"),
        F.max("InvoiceDate").alias("LastSale"),
        F.count(F.lit(1)).alias("Sales"),
        F.sum("Quantity").alias("Units"),
    )
