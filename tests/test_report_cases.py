"""Hand-sized report cases: ties, orderings, namesakes, orphans and exact money."""

from __future__ import annotations

import datetime as dt
import decimal

from salesmart.plans import reports
from salesmart.plans.star import StarModel
from salesmart.schemas import TABLES

D = decimal.Decimal


def _model(spark, **rows) -> StarModel:
    """A star over small hand-built source tables; unspecified tables are empty."""
    tables = {
        name: spark.createDataFrame(rows.get(name, []), spec.schema)
        for name, spec in TABLES.items()
    }
    return StarModel(tables)


def _track(tid, name, album, price="0.99"):
    return (tid, name, album, 1, 1, None, 1000, 100, D(price))


def _invoice(iid, when, customer=1, total="1.00"):
    return (iid, customer, when, None, None, None, None, None, D(total))


def _line(lid, iid, tid, price="1.00", qty=1):
    return (lid, iid, tid, None if price is None else D(price), qty)


def test_ties_at_tenth_place_keep_binary_order(spark):
    titles = [f"T{c}" for c in "LKJIHGFEDCBA"]
    m = _model(
        spark,
        album=[(i, t, 1) for i, t in enumerate(titles)],
        track=[_track(i, f"n{i}", i) for i in range(12)],
        invoice=[_invoice(1, dt.datetime(2020, 1, 1))],
        invoice_line=[_line(i, 1, i) for i in range(12)],
    )
    got = [r["AlbumName"] for r in reports.top_albums(m).collect()]
    assert got == sorted(titles)[:10]


def test_month_names_sort_as_text_and_trends_by_calendar(spark):
    m = _model(
        spark,
        album=[(1, "A", 1)],
        track=[_track(1, "t", 1)],
        invoice=[_invoice(i, dt.datetime(2021, mth, 5)) for i, mth in [(1, 1), (2, 2), (3, 4)]],
        invoice_line=[_line(i, i, 1) for i in (1, 2, 3)],
    )
    named = [r["MonthString"] for r in reports.monthly_album_revenue(m).collect()]
    assert named == ["April", "February", "January"]
    assert [r["Month"] for r in reports.revenue_trend_monthly(m).collect()] == [1, 2, 4]


def test_namesakes_merge_only_on_exact_text(spark):
    m = _model(
        spark,
        album=[(1, "Café", 1), (2, "Café", 2), (3, "Cafe", 3)],
        track=[_track(i, "t", i) for i in (1, 2, 3)],
        invoice=[_invoice(1, dt.datetime(2020, 1, 1))],
        invoice_line=[_line(i, 1, i) for i in (1, 2, 3)],
    )
    got = {r["AlbumName"]: r["TotalRevenue"] for r in reports.album_track_revenue(m).collect()}
    assert got == {"Café": D("2.00"), "Cafe": D("1.00")}


def test_line_without_invoice_counts_by_album_not_by_month(spark):
    m = _model(
        spark,
        album=[(1, "A", 1)],
        track=[_track(1, "t", 1)],
        invoice=[_invoice(1, dt.datetime(2020, 3, 1))],
        invoice_line=[_line(1, 1, 1), _line(2, 99, 1, "5.00")],
    )
    fact = {r["InvoiceLineId"]: r for r in m.fact_sales.collect()}
    assert fact[2]["InvoiceId"] == 99 and fact[2]["Date_dim_idDate_dim"] is None
    assert fact[2]["Customer_CustomerId"] is None and fact[2]["Employee_EmployeeId"] is None
    assert reports.top_albums(m).first()["TotalRevenue"] == D("6.00")
    assert [r["TotalRevenue"] for r in reports.monthly_album_revenue(m).collect()] == [D("1.00")]


def test_customer_stored_twice_doubles_its_sales(spark):
    customer = (7, "Ann", "Lee", None, "1 Main", "X", None, "C", "00001", "p", None, None, None)
    m = _model(
        spark,
        store_customer=[customer, customer],
        album=[(1, "A", 1)],
        track=[_track(1, "t", 1)],
        invoice=[_invoice(1, dt.datetime(2020, 3, 1), customer=7)],
        invoice_line=[_line(1, 1, 1)],
    )
    assert m.dim_customer.count() == 1
    assert m.fact_sales.count() == 2


def test_money_is_exact_and_null_revenue_sorts_last(spark):
    m = _model(
        spark,
        album=[(1, "Cheap", 1), (2, "Unknown", 1)],
        track=[_track(1, "t", 1, "9.99"), _track(2, "u", 2)],
        invoice=[_invoice(1, dt.datetime(2020, 3, 1))],
        invoice_line=[_line(1, 1, 1, "0.10", 3), _line(2, 1, 2, "1.00", None)],
    )
    rows = reports.top_albums(m).collect()
    assert [(r["AlbumName"], r["TotalRevenue"]) for r in rows] == [("Cheap", D("0.30")), ("Unknown", None)]


def test_no_sales_give_empty_reports_with_their_columns(spark):
    m = _model(spark, album=[(1, "A", 1)], track=[_track(1, "t", 1)])
    for report, cols in [
        (reports.top_albums, ["AlbumName", "TotalRevenue"]),
        (reports.top_artist_tracks, ["ArtistName", "TrackName", "TotalRevenue"]),
        (reports.top_artists, ["ArtistName", "TotalRevenue"]),
        (reports.album_track_revenue, ["AlbumName", "TrackName", "TotalRevenue"]),
        (reports.monthly_album_revenue, ["Year", "MonthString", "AlbumName", "TotalRevenue"]),
    ]:
        df = report(m)
        assert df.columns == cols and df.count() == 0


def test_track_dimension_keeps_unmatched_tracks_and_repeats_ambiguous_labels(spark):
    m = _model(
        spark,
        artist=[(1, "X"), (2, "Y")],
        album=[(1, "A", 1), (2, "B", 9), (3, "C", 2), (3, "C again", 2)],
        track=[_track(1, "one", 1), _track(1, "one", 1), _track(2, "two", 2), _track(3, "three", 3), _track(4, "four", None)],
        media_type=[(1, "MPEG")],
        genre=[(1, "Rock")],
    )
    rows = [(r.TrackId, r.Name, r.Album, r.Artist) for r in m.dim_track.collect()]
    assert sorted(rows) == [(1, "one", "A", "X"), (2, "two", "B", None), (3, "three", "C", "Y"), (3, "three", "C again", "Y"), (4, "four", None, None)]


def test_employee_and_invoice_dimensions_hold_each_different_row_once(spark):
    names = TABLES["employee"].schema.fieldNames()
    people = [(1, "Adams", None), (2, "Park", 1), (2, "Park", 7), (2, "Parks", 1)]
    staff = [tuple(dict(zip(("EmployeeId", "LastName", "ReportsTo"), p, strict=True)).get(n) for n in names) for p in people]
    found = _model(spark, employee=staff).dim_employee
    assert "ReportsTo" not in found.columns
    assert sorted((r.EmployeeId, r.LastName) for r in found.collect()) == [(1, "Adams"), (2, "Park"), (2, "Parks")]

    day = dt.datetime(2020, 5, 1)
    m = _model(spark, invoice=[_invoice(1, day), _invoice(1, day), _invoice(2, day), _invoice(None, day)])
    assert "CustomerId" not in m.dim_invoice.columns
    assert sorted((r.InvoiceId is None, r.InvoiceId) for r in m.dim_invoice.collect()) == [(False, 1), (False, 2), (True, None)]


def test_best_tracks_of_artists_and_albums(spark):
    m = _model(
        spark,
        artist=[(1, "X"), (2, "Y")],
        album=[(1, "A", 1), (2, "B", 1), (3, "C", 2)],
        track=[_track(1, "a", 1), _track(2, "b", 1), _track(3, "c", 2), _track(4, "d", 2), _track(5, "e", 3)],
        invoice=[_invoice(1, dt.datetime(2020, 1, 1))],
        invoice_line=[_line(i, 1, t, price) for i, (t, price) in enumerate([(1, "2.00"), (2, "2.00"), (3, "1.00"), (3, "4.00"), (4, "0.50"), (5, None)])],
    )
    artists = [tuple(r) for r in reports.top_tracks_per_artist(m).collect()]
    assert sorted(artists) == [("X", "a", D("2.00"), 2), ("X", "b", D("2.00"), 3), ("X", "c", D("5.00"), 1), ("Y", "e", None, 1)]
    albums = [tuple(r) for r in reports.best_tracks_per_album(m).collect()]
    assert sorted(albums) == [("A", "a", D("2.00")), ("A", "b", D("2.00")), ("B", "c", D("5.00"))]
