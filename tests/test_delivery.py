"""A star updated by a new delivery equals one built from it; other files stay."""

import os

from pyspark.sql import functions as F

from salesmart.plans.delivery import PART, apply_delivery, changed_ids, store_star
from salesmart.plans.staging import star_frames
from salesmart.sources.tables import read_tables
from tablesupport import bag, data_dir


def _files(spark, frames):
    """The files that the stored tables are read from."""
    return {name: set(spark.table(f"d_star.{name}").inputFiles()) for name in frames}


def _rows(frames):
    return {name: bag(df.drop(PART).collect()) for name, df in frames.items()}


def _stored(spark, frames):
    return _rows({name: spark.table(f"d_star.{name}") for name in frames})


def test_update_equals_a_full_build(spark, scratch):
    old = read_tables(spark, data_dir("odd"))
    new = dict(old)
    # Lines 100 to 199 sold twice as much, 300 to 999 are withdrawn, one is repeated, one arrives.
    lines = old["invoice_line"].where("InvoiceLineId NOT BETWEEN 300 AND 999")
    changed = F.when(F.col("InvoiceLineId").between(100, 199), F.col("Quantity") * 2 + 1).otherwise(F.col("Quantity"))
    extra = lines.where("InvoiceLineId = 5").withColumn("InvoiceLineId", F.lit(10_000_000).cast("long"))
    new["invoice_line"] = lines.withColumn("Quantity", changed).unionByName(extra).unionByName(lines.where("InvoiceLineId = 50"))
    before, after = star_frames(old), star_frames(new)
    store_star(spark, before, "d_star", scratch, width=500)
    files = _files(spark, before)
    changes = apply_delivery(spark, after, "d_star", scratch, width=500).collect()
    assert _stored(spark, after) == _rows(after)

    was, now = ({r[0] for r in f["fact_sales"].select("InvoiceLineId").collect()} for f in (before, after))
    quantity = {r[0] for r in before["fact_sales"].where("InvoiceLineId BETWEEN 100 AND 199").where("Quantity IS NOT NULL").select("InvoiceLineId").collect()}
    assert {(r.table_name, r.id, r.change) for r in changes} == (
        {("fact_sales", i, "insert") for i in now - was}
        | {("fact_sales", i, "delete") for i in was - now}
        | {("fact_sales", i, "update") for i in quantity | {50}}
    )
    now = _files(spark, before)
    assert all(now[name] == files[name] for name in before if name != "fact_sales")
    gone = files["fact_sales"] - now["fact_sales"]
    assert {os.path.basename(os.path.dirname(f)) for f in gone} == {f"{PART}=0", f"{PART}=1"}

    files = _files(spark, before)
    assert apply_delivery(spark, after, "d_star", scratch, width=500).collect() == []
    assert _files(spark, before) == files


def test_ids_are_compared_in_one_shuffle(spark):
    columns = f"EmployeeId long, City string, State string, {PART} long"
    stored = spark.createDataFrame([(1, "Oslo", None, 0), (2, "Rome", None, 0), (3, "Bonn", "a", 0), (3, "Bonn", "a", 0), (None, "x", "y", -1)], columns)
    new = spark.createDataFrame([(1, None, "Oslo", 0), (3, "Bonn", "a", 0), (4, "Bern", None, 0), (None, "x", "y", -1)], columns)
    found = changed_ids(stored, new, "dim_employee")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r.id, r.change) for r in found.collect()} == {(1, "update"), (2, "delete"), (3, "update"), (4, "insert")}
