"""Calendar attributes of the date dimension on hand-picked timestamps."""

from __future__ import annotations

import datetime as dt

from salesmart.plans.star import dim_date

CASES = [
    # timestamp, Day, DayOfWeek, DayOfWeekString, Month, MonthString, Year, Week, Quarter
    ("2021-01-02 00:00:00", 2, 7, "Saturday", 1, "January", 2021, 53, 1),
    ("2021-01-03 00:00:00", 3, 1, "Sunday", 1, "January", 2021, 53, 1),
    ("2021-01-04 00:00:00", 4, 2, "Monday", 1, "January", 2021, 1, 1),
    ("2024-02-29 00:00:00", 29, 5, "Thursday", 2, "February", 2024, 9, 1),
    ("2024-03-31 23:59:59", 31, 1, "Sunday", 3, "March", 2024, 13, 1),
    ("2024-04-01 00:00:00", 1, 2, "Monday", 4, "April", 2024, 14, 2),
    ("2024-12-30 00:00:00", 30, 2, "Monday", 12, "December", 2024, 1, 4),
]


def _invoices(spark, stamps):
    rows = [(i + 1, None if s is None else dt.datetime.fromisoformat(s)) for i, s in enumerate(stamps)]
    return spark.createDataFrame(rows, "InvoiceId bigint, InvoiceDate timestamp_ntz")


def test_calendar_attributes(spark):
    out = dim_date(_invoices(spark, [c[0] for c in CASES])).orderBy("idDate_dim").collect()
    for row, case in zip(out, CASES):
        assert tuple(row)[2:] == case[1:]


def test_null_timestamp_gives_null_attributes(spark):
    row = dim_date(_invoices(spark, [None])).first()
    assert all(v is None for v in tuple(row)[1:])


def test_wall_clock_kept_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = dim_date(_invoices(spark, ["2024-03-10 02:30:00"])).first()
        assert row["Timestamp"] == dt.datetime(2024, 3, 10, 2, 30)
        assert (row["Day"], row["Month"], row["DayOfWeekString"]) == (10, 3, "Sunday")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_two_invoices_one_day_give_two_rows(spark):
    df = dim_date(_invoices(spark, ["2024-05-01 10:00:00", "2024-05-01 11:00:00"]))
    assert df.count() == 2
