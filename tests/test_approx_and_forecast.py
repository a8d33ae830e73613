"""Approximate aggregates meet their stated error bounds; fits match numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import approx, forecast, reports
from salesmart.plans.star import StarModel
from salesmart.sources.tables import read_table

from tablesupport import data_dir


def test_top_tracks_guarantee(spark):
    folder = data_dir("odd")
    lines = read_table(spark, folder, "invoice_line")
    exact = {r["TrackId"]: r["u"] for r in lines.where(F.col("TrackId").isNotNull()).groupBy(
        "TrackId").agg(F.sum("Quantity").alias("u")).collect() if r["u"] is not None}
    total = sum(exact.values())
    got = {r["TrackId"]: r["EstimatedUnits"] for r in approx.approx_top_tracks(lines).collect()}
    for t, u in exact.items():
        if u >= 0.01 * total:
            assert t in got
        if u < 0.005 * total:
            assert t not in got
    for t, e in got.items():
        assert abs(e - exact[t]) <= 0.001 * total


def test_top_tracks_small_k_still_bounded(spark):
    rows = [(t, 1) for t in range(300) for _ in range(1 + (t % 5))] + [(999, 1)] * 400
    lines = spark.createDataFrame(rows, "TrackId bigint, Quantity bigint").repartition(4)
    got = {r["TrackId"]: r["EstimatedUnits"] for r in approx.approx_top_tracks(lines, k=20).collect()}
    total = sum(q for _, q in rows)
    assert 999 in got and 400 - got[999] <= total / 21


def test_distinct_customer_estimates_within_bounds(spark):
    folder = data_dir("sf0.01")
    est = {r["AlbumName"]: r["CustomersEstimate"]
           for r in jobs.approx_distinct_customers_per_album(spark, folder).collect()}
    exact = {r["AlbumName"]: r["Customers"]
             for r in jobs.distinct_customers_per_album(spark, folder).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_quantile_positions(spark):
    folder = data_dir("odd")
    inv = read_table(spark, folder, "invoice")
    vals = sorted(r["Total"] for r in inv.distinct().collect() if r["Total"] is not None)
    n = len(vals)
    for r in approx.approx_invoice_total_quantiles(inv).collect():
        p, v = r["percentile"], r["TotalAtPercentile"]
        positions = [i + 1 for i, x in enumerate(vals) if x == v]
        assert any(abs(pos - p * n) <= 0.01 * n + 1 for pos in positions)


def test_forecast_matches_numpy(spark):
    m = StarModel.read(spark, data_dir("sf0.001"))
    monthly = reports.revenue_trend_monthly(m).where("Year IS NOT NULL").collect()
    t = np.array([r["Year"] * 12 + r["Month"] for r in monthly], dtype=float)
    y = np.array([float(r["TotalRevenue"]) for r in monthly])
    b, a = np.polyfit(t - t.min(), y, 1)
    got = forecast.monthly_revenue_forecast(reports.revenue_trend_monthly(m)).collect()
    assert len(got) == 12
    last = t.max()
    for i, r in enumerate(got, start=1):
        assert abs(r["ForecastRevenue"] - (a + b * (last + i - t.min()))) < 1e-6 * max(1, abs(a))


def test_album_slope_matches_numpy(spark):
    rows = [("A", 2020, 1, 10), ("A", 2020, 2, 12), ("A", 2020, 4, 20), ("B", 2021, 1, 5), (None, 2020, 1, 1),
            (None, 2021, 1, 3)]
    df = spark.createDataFrame(rows, "AlbumName string, Year int, Month int, TotalRevenue int")
    got = {r["AlbumName"]: (r["Months"], r["Slope"]) for r in forecast.album_revenue_trend(df).collect()}
    assert got["B"] == (1, None)
    assert abs(got["A"][1] - np.polyfit([1, 2, 4], [10, 12, 20], 1)[0]) < 1e-9
    assert abs(got[None][1] - 2 / 12) < 1e-9


def test_seasonal_forecast_shape(spark):
    out = jobs.seasonal_revenue_forecast(spark, data_dir("sf0.001"))
    totals = out.where("Series = 'total'").collect()
    assert len(totals) == 12 and all(r["AlbumName"] is None for r in totals)


def test_seasonal_forecast_matches_numpy(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for album in ("A", None):
        for mi in range(2019 * 12, 2019 * 12 + 30):
            if rnd.random() < 0.15:
                continue  # months without sales have no row
            rows.append((album, mi // 12, mi % 12 + 1, float(100 + (mi % 12) * 7 + rnd.randint(0, 20))))
    df = spark.createDataFrame(rows, "AlbumName string, Year int, Month int, TotalRevenue double")
    # Sales of unknown tracks count in the total alone.
    every_sale = df.groupBy("Year", "Month").agg((F.sum("TotalRevenue") + F.col("Month") * 3).alias("TotalRevenue"))
    got = {
        (r["Series"], r["AlbumName"], r["Year"], r["Month"]): r["ForecastRevenue"]
        for r in forecast.seasonal_revenue_forecast(df, every_sale).collect()
    }

    def expected(series_rows):
        t = np.array([y * 12 + m - 1 for y, m, _ in series_rows], dtype=float)
        v = np.array([x for _, _, x in series_rows])
        b, a = np.polyfit(t, v, 1)
        resid = v - (a + b * t)
        season = {k: resid[(t % 12) == k].mean() for k in set((t % 12).astype(int))}
        last = int(t.max())
        return {
            (mi // 12, mi % 12 + 1): a + b * mi + season.get(mi % 12, 0.0)
            for mi in range(last + 1, last + 13)
        }

    for album in ("A", None):
        mine = [(y, m, x) for al, y, m, x in rows if al == album]
        for (y, m), want in expected(mine).items():
            assert abs(got[("album", album, y, m)] - want) < 1e-6
    totals = {}
    for _, y, m, x in rows:
        totals[(y, m)] = totals.get((y, m), m * 3.0) + x
    for (y, m), want in expected([(y, m, x) for (y, m), x in sorted(totals.items())]).items():
        assert abs(got[("total", None, y, m)] - want) < 1e-6


def test_approximations_on_empty_and_customerless_input(spark):
    import decimal

    inv = spark.createDataFrame([(1, None), (2, None)], "InvoiceId bigint, Total decimal(10,2)")
    rows = approx.approx_invoice_total_quantiles(inv).collect()
    assert len(rows) == 7 and all(r["TotalAtPercentile"] is None for r in rows)
    fact = spark.createDataFrame(
        [(1, None, 1, decimal.Decimal("1.00")), (2, 5, 1, decimal.Decimal("1.00"))],
        "TrackId bigint, Customer_CustomerId bigint, Quantity bigint, UnitPrice decimal(10,2)",
    )
    dim = spark.createDataFrame([(1, "Lonely"), (2, "Known")], "TrackId bigint, Album string")
    got = {r["AlbumName"]: r["CustomersEstimate"]
           for r in approx.approx_distinct_customers_per_album(fact, dim).collect()}
    assert got == {"Lonely": 0, "Known": 1}
