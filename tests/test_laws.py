"""Laws the model keeps, checked on the dirty tables."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from salesmart.functions.revenue import line_revenue
from salesmart.plans import reports
from salesmart.plans.star import StarModel
from salesmart.sources.tables import read_tables

from tablesupport import bag, data_dir


def _unique_parents(spark, folder):
    t = read_tables(spark, folder)
    t["invoice"] = t["invoice"].dropDuplicates(["InvoiceId"])
    t["store_customer"] = t["store_customer"].dropDuplicates(["CustomerId"])
    t["employee"] = t["employee"].where(F.col("EmployeeId").isNotNull()).dropDuplicates(["EmployeeId"])
    t["track"] = t["track"].dropDuplicates(["TrackId"])
    return StarModel(t)


def test_fact_keeps_every_line_once_with_unique_parents(spark):
    m = _unique_parents(spark, data_dir("odd"))
    assert m.fact_sales.count() == m.tables["invoice_line"].count()


def test_album_track_revenue_sums_to_fact_revenue_of_known_tracks(spark):
    m = _unique_parents(spark, data_dir("odd"))
    known = m.fact_sales.join(m.tables["track"].select("TrackId"), "TrackId", "left_semi")
    want = known.agg(F.sum(line_revenue())).first()[0]
    got = reports.album_track_revenue(m).agg(F.sum("TotalRevenue")).first()[0]
    assert got == want


def test_yearly_equals_months_summed_and_rollup_levels_add_up(spark):
    m = StarModel.read(spark, data_dir("odd"))
    months = defaultdict(int)
    for r in reports.revenue_trend_monthly(m).collect():
        if r["TotalRevenue"] is not None:
            months[r["Year"]] += r["TotalRevenue"]
    years = {r["Year"]: r["TotalRevenue"] for r in reports.revenue_trend_yearly(m).collect()}
    assert {k: v for k, v in years.items() if v is not None} == dict(months)
    rows = reports.revenue_rollup_calendar(m).collect()
    level = defaultdict(list)
    for r in rows:
        level[r["Level"]].append(r)
    total = level["all"][0]["TotalRevenue"]
    assert sum(r["TotalRevenue"] for r in level["year"]) == total
    assert sum(r["TotalRevenue"] for r in level["quarter"]) == total
    assert sum(r["TotalRevenue"] for r in level["month"]) == total


def test_repartitioned_input_gives_the_same_reports(spark):
    folder = data_dir("odd")
    plain = StarModel.read(spark, folder)
    t = read_tables(spark, folder)
    t["invoice_line"] = t["invoice_line"].repartition(13, "TrackId")
    t["invoice"] = t["invoice"].repartition(5)
    shuffled = StarModel(t)
    for report in (reports.album_track_revenue, reports.monthly_album_revenue, reports.top_customers):
        assert bag(report(plain).collect()) == bag(report(shuffled).collect())
