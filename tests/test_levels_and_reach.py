"""Revenue levels and artist reach against plain solutions of small cases."""

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np

from salesmart.plans import levels, reach


def _cost(series, starts):
    steps = [(b - a) ** 2 for a, b in itertools.pairwise(series)]
    cost = 3 * sum(steps) / len(steps) / 2 * math.log(len(series)) * (len(starts) - 1)
    for a, b in itertools.pairwise([*starts, len(series)]):
        mean = sum(series[a:b]) / (b - a)
        cost += sum((x - mean) ** 2 for x in series[a:b])
    return cost


def test_levels_are_the_cheapest_of_all_divisions():
    draw = random.Random(5)
    series = [[draw.choice((0, 3, 20)) * (1 + (i > draw.randrange(20))) + draw.random() for i in range(22)] for _ in range(60)]
    series += [[0.1] * 22, [1.0] * 11 + [9.0] * 11, [0.0] * 6 + [5.0] * 6 + [0.0] * 10]
    divisions = [[0, *b] for k in range(3) for b in itertools.combinations(range(6, 17), k) if all(y - x >= 6 for x, y in itertools.pairwise(b))]
    found = levels.level_starts(np.array(series))
    for values, starts in zip(series, found, strict=True):
        assert starts in divisions
        assert math.isclose(_cost(values, starts), min(_cost(values, d) for d in divisions), abs_tol=1e-7)
    assert found[-3:] == [[0], [0, 11], [0, 6, 12]]
    assert levels.level_starts(np.ones((2, 5))) == [[0], [0]]


def test_albums_count_missing_months_as_zero(spark):
    months = "Year int, Month int, TotalRevenue decimal(38,2)"
    monthly = spark.createDataFrame([(2020, 3, None), (2021, 12, None), (None, None, None)], months)
    rows = [(2021, m, "late", 8) for m in range(1, 13)] + [(2020 + m // 12, m % 12 + 1, None, 5) for m in range(2, 24)]
    rows += [(None, None, "late", 99), (2020, 3, "late", None), (2020, 7, "once", 4)]
    albums = spark.createDataFrame(rows, "Year int, Month int, AlbumName string, TotalRevenue int")
    found = levels.album_revenue_breaks(monthly, albums).collect()
    assert [tuple(r) for r in found] == [("late", 2021, 1, 0.0, 8.0)]
    assert levels.album_revenue_breaks(monthly.limit(0), albums.limit(0)).isEmpty()


def _walk(since):
    """The walk's long-run shares from its full matrix."""
    artists = sorted({a for found in since.values() for a in found})
    n = len(artists)
    steps = np.full((n, n), 0.15 / n)
    for i, artist in enumerate(artists):
        fans = [found for found in since.values() if artist in found]
        for found in fans:
            before = [a for a in found if found[a] < found[artist]] or artists
            for other in before:
                steps[i, artists.index(other)] += 0.85 / len(fans) / len(before)
    return dict(zip(artists, np.linalg.matrix_power(steps, 500)[0], strict=True))


def test_reach_equals_the_walk_of_the_full_matrix(spark):
    draw = random.Random(8)
    day = datetime(2020, 1, 1)
    album = {a: a % 13 for a in range(40)}
    invoice = [(i, draw.randrange(12) if i % 9 else 0, day + timedelta(days=draw.randrange(40))) for i in range(90)]
    lines = [(i, draw.choice((1, draw.randrange(40)))) for i in range(90) for _ in range(draw.randrange(4))]
    odd = [(900, None, day), (901, 3, None), (None, 4, day), invoice[5]]
    since = {}
    for i, track in lines:
        _, customer, when = invoice[i]
        found = since.setdefault(customer, {})
        found[album[track]] = min(found.get(album[track], when), when)
    found = reach.discoveries(
        spark.createDataFrame(lines + lines[:30] + [(900, 2), (901, 2), (None, 2), (3, None), (4, 777)], "InvoiceId long, TrackId long"),
        spark.createDataFrame(invoice + odd, "InvoiceId long, CustomerId long, InvoiceDate timestamp_ntz"),
        spark.createDataFrame([(t, t) for t in range(40)] + [(50, None), (None, 1), (7, 7)], "TrackId long, AlbumId long"),
        spark.createDataFrame([*album.items(), (60, None), (None, 99)], "AlbumId long, ArtistId long"),
    )
    assert {(r.CustomerId, r.ArtistId): r.since for r in found.collect()} == {(c, a): w for c, f in since.items() for a, w in f.items()}
    shares = {r.ArtistId: r.Reach for r in reach.artist_reach(found).collect()}
    expected = _walk(since)
    assert shares.keys() == expected.keys() and math.isclose(sum(shares.values()), 1)
    assert all(math.isclose(shares[a], expected[a], rel_tol=5e-4) for a in expected)
    assert reach.artist_reach(found.limit(0)).isEmpty()
    alone = reach.artist_reach(found.where("ArtistId = 1")).collect()
    assert [tuple(r) for r in alone] == [(1, 1.0)]


def test_reach_finds_the_discoveries_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            calls.add(batch.num_rows)
            yield batch

    rows = [(c, a, datetime(2020, 1, 1 + (c * a) % 20)) for c in range(1, 7) for a in range(1, 6)]
    found = spark.createDataFrame(rows, "CustomerId long, ArtistId long, since timestamp_ntz")
    reach.artist_reach(found.mapInArrow(seen, found.schema)).collect()
    assert calls.value == len(rows)
