"""How customers buy: scores for marketing, and buying spells with pauses between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.running import total_before
from salesmart.operators.runs import numbered_runs
from salesmart.session import kept

SCORES = 5
PAUSE_DAYS = 90
MEASURES = {"Recency": "LastPurchase", "Frequency": "Invoices", "Monetary": "TotalRevenue"}


def _score(customers: DataFrame, measure: str, number: int) -> Column:
    """1 for the lowest values up to ``SCORES`` for the highest, by how many customers lie below.

    Customers are counted per value, and running sums over the values tell where the
    score rises; the few values at which it does are all that is needed per customer.
    """
    values = customers.groupBy(measure).agg(F.count(F.lit(1)).alias("customers"))
    below = total_before(values, [measure], "customers", "below")
    steps = range(1, SCORES)
    starts = below.agg(*[F.min(F.when(F.col("below") * SCORES >= k * number, F.col(measure))).alias(f"s{k}") for k in steps]).first()
    score = F.lit(1)
    for start in starts:
        if start is not None:
            kind = customers.schema[measure].dataType
            score = score + F.when(F.col(measure) >= F.lit(str(start)).cast(kind), 1).otherwise(0)
    return score.cast("int")


def customer_rfm_scores(summary: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much customers bought.

    ``summary`` has a row per customer (see ``reports.customer_lifetime_summary``).
    Customers without a dated purchase or revenue are left out.  Equal values score
    the same, so with many ties some scores may be missing.
    """
    known = summary.where("LastPurchase IS NOT NULL AND TotalRevenue IS NOT NULL")
    customers = kept(known.select("CustomerId", *MEASURES.values()), "customer-measures")
    number = customers.count()
    return customers.select("CustomerId", *[_score(customers, m, number).alias(name) for name, m in MEASURES.items()])


def customer_purchase_sessions(invoice: DataFrame, pause_days: int = PAUSE_DAYS) -> DataFrame:
    """Each customer's chains of purchases that follow each other within ``pause_days``.

    A longer pause begins a new session.  Repeated invoice rows count once.
    """
    purchases = kept(invoice.where("CustomerId IS NOT NULL AND InvoiceDate IS NOT NULL").distinct(), "purchases")
    pause = F.expr(f"INTERVAL {pause_days} DAYS")
    runs = numbered_runs(purchases, "CustomerId", F.year("InvoiceDate"), ["InvoiceDate", "InvoiceId"], "InvoiceDate", lambda before, own: before + pause < own)
    return runs.groupBy("CustomerId", "run").agg(
        F.min("InvoiceDate").alias("SessionStart"),
        F.max("InvoiceDate").alias("SessionEnd"),
        F.count(F.lit(1)).alias("Invoices"),
        F.sum("Total").cast("decimal(38,2)").alias("TotalBilled"),
    ).drop("run")
