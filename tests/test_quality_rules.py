"""Quality checks on small hand-built rows, against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.plans import quality
from salesmart.schemas import TABLES
from salesmart.sources.tables import read_table

from tablesupport import data_dir


def test_clean_missing_values_brute_force(spark):
    # Made-up customer text values for the test, including odd blanks.
    values = ["NULL", " NULL ", "\tNULL\n", "null", "N/A", "", "   ", " ", " Kept ", "Acme", None]
    rows = [(i, v, "x") for i, v in enumerate(values)]
    schema = TABLES["store_customer"].schema
    full = [tuple([i] + [v] * 11 + [7]) for i, v, _ in rows]
    df = spark.createDataFrame(full, schema)
    out = quality.clean_missing_values(df).orderBy("CustomerId").collect()
    for r, v in zip(out, values):
        expect = None if v is None or v.strip() in ("", "NULL") else v
        assert r["Company"] == expect and r["Email"] == expect and r["SupportRepId"] == 7
    again = quality.clean_missing_values(quality.clean_missing_values(df))
    assert again.collect() == quality.clean_missing_values(df).collect()


def test_clean_missing_values_keeps_rows(spark):
    df = read_table(spark, data_dir("odd"), "store_customer")
    out = quality.clean_missing_values(df)
    assert out.count() == df.count() and out.schema == df.schema


def test_key_conflicts_brute_force(spark):
    schema = TABLES["store_customer"].schema
    base = [1, "A", "B", None, "1 Main", "C", None, "X", "0001", "p", None, "e@x", 5]
    changed = list(base)
    changed[4], changed[11] = "2 Main", "f@x"
    nulled = list(base)
    nulled[12] = None
    rows = [tuple(base), tuple(base), tuple(changed), tuple([2] + base[1:]), tuple([3] + base[1:]),
            tuple([3] + nulled[1:])]
    out = {r["CustomerId"]: r for r in quality.customer_key_conflicts(spark.createDataFrame(rows, schema)).collect()}
    assert set(out) == {1, 3}
    assert (out[1]["copies"], out[1]["versions"], out[1]["changed_columns"]) == (3, 2, ["Address", "Email"])
    assert (out[3]["copies"], out[3]["versions"], out[3]["changed_columns"]) == (2, 2, ["SupportRepId"])


def test_checks_count_what_brute_force_counts(spark):
    folder = data_dir("odd")
    tables = {n: read_table(spark, folder, n) for n in TABLES}
    fk = {(r[0], r[1]): r[3] for r in quality.check_foreign_key(tables).collect()}
    album_ids = {r[0] for r in tables["album"].select("AlbumId").collect()}
    want = sum(1 for r in tables["track"].select("AlbumId").collect() if r[0] is not None and r[0] not in album_ids)
    assert fk[("track", "AlbumId")] == want
    pk = {(r[0], r[1]): r[2] for r in quality.check_primary_key(tables).collect()}
    ids = [r[0] for r in tables["invoice"].select("InvoiceId").collect() if r[0] is not None]
    dup = {str(i): ids.count(i) for i in set(ids) if ids.count(i) > 1}
    assert {k[1]: v for k, v in pk.items() if k[0] == "invoice"} == dup
    nn = {(r[0], r[1]): r[2] for r in quality.check_not_null(tables).collect()}
    assert len(nn) == 12
    bounds = {(r[0], r[1]): r[3] for r in quality.check_column_bounds(tables).collect()}
    names = [r[0] for r in tables["track"].select("Name").collect()]
    assert bounds[("track", "Name")] == sum(1 for n in names if n is not None and len(n) > 200)
