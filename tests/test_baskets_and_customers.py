"""Baskets, recommendations and customer scores against brute force on small rows."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from salesmart import jobs
from salesmart.operators.joins import hot_lookup
from salesmart.plans import customers, reports
from tablesupport import data_dir

LINES = "InvoiceLineId long, InvoiceId long, TrackId long, UnitPrice decimal(10,2), Quantity long"


def _sales(draw):
    """(invoice, track) pairs: one invoice holds nearly the whole catalogue, one track sells everywhere."""
    pairs = [(0, track) for track in range(300)]
    pairs += [(invoice, draw.randrange(320)) for invoice in range(1, 60) for _ in range(draw.randrange(1, 6))]
    return pairs + [(invoice, 7) for invoice in range(60)] + [(None, 1), (3, None), (4, 999)]


def _check_recommendations(bought, rows):
    buyers = Counter(a for albums in bought.values() for a in albums)
    given = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.CustomerId, r.Rank)):
        given[r.CustomerId].append((r.Rank, r.AlbumId))
    theirs = others = 0.0
    for customer, albums in bought.items():
        ranks, new = zip(*given.pop(customer, [(0, None)]), strict=True)
        lacking = [a for a in buyers if a not in albums]
        if not lacking:
            assert new == (None,)
            continue
        assert ranks == tuple(range(1, min(10, len(lacking)) + 1))
        assert len(set(new)) == len(new) and set(new) <= set(lacking)
        theirs += sum(buyers[a] for a in new) / len(new)
        others += sum(buyers[a] for a in lacking) / len(lacking)
    assert not given
    return theirs, others


def test_recommendations_on_dirty_tables(spark):
    folder = data_dir("odd")
    tables = {n: spark.read.parquet(f"{folder}/{n}.parquet").toPandas() for n in ("invoice_line", "invoice", "track")}
    joined = tables["invoice_line"][["InvoiceId", "TrackId"]].dropna().merge(tables["track"][["TrackId", "AlbumId"]].dropna(), on="TrackId")
    joined = joined.merge(tables["invoice"][["InvoiceId", "CustomerId"]].dropna(), on="InvoiceId")
    bought = {int(c): set(map(int, g)) for c, g in joined.groupby("CustomerId")["AlbumId"]}
    theirs, others = _check_recommendations(bought, jobs.album_recommendations(spark, folder).collect())
    assert theirs >= others


def _rank_scores(values):
    return [1 + 5 * sum(other < value for other in values) // len(values) for value in values]


def test_scores_count_the_customers_below(spark):
    draw = random.Random(3)
    start = datetime(2020, 1, 1)
    rows = [(i, start + timedelta(hours=draw.randrange(300)), draw.choice((1, 1, 1, 1, 2, 9)), draw.randrange(100) / 100) for i in range(500)]
    summary = "CustomerId long, LastPurchase timestamp_ntz, Invoices long, TotalRevenue double"
    table = spark.createDataFrame(rows + [(900, None, 1, 1.0), (901, start, 1, None)], summary)
    table = table.withColumn("TotalRevenue", table.TotalRevenue.cast("decimal(38,2)"))
    found = {tuple(r) for r in customers.customer_rfm_scores(table).collect()}
    columns = [_rank_scores([row[i] for row in rows]) for i in (1, 2, 3)]
    assert found == set(zip(range(500), *columns, strict=True))
    assert customers.customer_rfm_scores(table.where("false")).collect() == []


def test_scores_on_dirty_tables(spark):
    folder = data_dir("odd")
    summary = reports.customer_lifetime_summary(jobs._model(spark, folder)).collect()
    known = [r for r in summary if r.LastPurchase is not None and r.TotalRevenue is not None]
    columns = [_rank_scores([r[name] for r in known]) for name in ("LastPurchase", "Invoices", "TotalRevenue")]
    expected = set(zip([r.CustomerId for r in known], *columns, strict=True))
    assert {tuple(r) for r in jobs.customer_rfm_scores(spark, folder).collect()} == expected


def test_hot_keys_are_looked_up_once_each(spark):
    left = spark.createDataFrame([(i, 5 if i % 3 else i) for i in range(3000)] + [(-1, None)], "row long, k long")
    right = spark.createDataFrame([(k, k * 2) for k in range(0, 2000)], "k long, double long")
    found = sorted(tuple(r) for r in hot_lookup(left, right, "k").collect())
    assert found == [(i, k, 2 * k) for i in range(3000) if (k := 5 if i % 3 else i) < 2000]
