"""Revenue reports against totals worked out in pandas from the same source tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from salesmart import jobs

from tablesupport import bag, data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def sales(folder):
    """One row per sale line and match, with the labels of its track and the date of its invoice."""

    def read(name, *columns):
        return pd.read_parquet(os.path.join(folder, f"{name}.parquet"), columns=list(columns))

    def matched(left, right, key):
        return left.merge(right.dropna(subset=[key]), how="left", on=key)

    lines = read("invoice_line", "InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity")
    invoices = read("invoice", "InvoiceId", "CustomerId", "InvoiceDate")
    customers = read("store_customer", "CustomerId", "SupportRepId")
    staff = read("employee", "EmployeeId").rename(columns={"EmployeeId": "SupportRepId"})
    fact = matched(matched(matched(lines, invoices, "InvoiceId"), customers, "CustomerId"), staff, "SupportRepId")
    tracks = read("track", "TrackId", "GenreId", "MediaTypeId")
    genres = read("genre", "GenreId", "Name").rename(columns={"Name": "Genre"})
    media = read("media_type", "MediaTypeId", "Name").rename(columns={"Name": "Media"})
    labelled = matched(matched(tracks, genres, "GenreId"), media, "MediaTypeId")
    labelled["known"] = True
    fact = matched(fact, labelled, "TrackId")
    fact["cents"] = (fact["UnitPrice"].astype(float) * 100).round() * fact["Quantity"]
    return fact


def _cents(rows, *labels):
    """Total in cents by the leading columns of a report."""
    return bag([(*[r[c] for c in labels], None if r["TotalRevenue"] is None else round(r["TotalRevenue"] * 100)) for r in rows])


def _totals(frame, keys):
    sums = frame.groupby(keys, dropna=False)["cents"].sum(min_count=1).reset_index()
    plain = sums.astype(object).where(sums.notna(), None)
    return bag([tuple(int(v) if isinstance(v, float) else v for v in row) for row in plain.itertuples(index=False)])


@pytest.mark.parametrize(
    "job,column,label",
    [("revenue_by_genre", "Genre", "Genre"), ("revenue_by_media_type", "MediaType", "Media")],
)
def test_revenue_by_track_label(spark, folder, sales, job, column, label):
    rows = getattr(jobs, job)(spark, folder).collect()
    assert _cents(rows, column) == _totals(sales[sales["known"].notna()], [label])


def test_revenue_by_year_and_month(spark, folder, sales):
    dated = sales[sales["InvoiceId"].isin(pd.read_parquet(os.path.join(folder, "invoice.parquet"))["InvoiceId"])]
    dated = dated.assign(Year=dated["InvoiceDate"].dt.year, Month=dated["InvoiceDate"].dt.month)
    assert _cents(jobs.revenue_trend_yearly(spark, folder).collect(), "Year") == _totals(dated, ["Year"])
    assert _cents(jobs.revenue_trend_monthly(spark, folder).collect(), "Year", "Month") == _totals(dated, ["Year", "Month"])
