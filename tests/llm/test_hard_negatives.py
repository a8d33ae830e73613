"""Hard negatives against a plain search, on small made-up vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import hard_negatives


def test_the_curve_visits_neighbours_in_turn():
    cells = np.array([[x, y, z] for x in range(4) for y in range(4) for z in range(4)], float)
    places = hard_negatives.curve_places(cells, 0, 4)
    assert len(set(places)) == 64
    path = cells[sorted(range(64), key=places.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def _vectors():
    draw = random.Random(7)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(600):
        vector = [c + draw.gauss(0, 0.4) for c in draw.choice(centres)]
        rows.append((i, vector if i % 50 else [0.5] * 6, draw.randrange(3)))
    rows += [(600 + i, [0.5] * 6, i % 3) for i in range(60)]
    rows += [rows[20], rows[21], (700, [0.3, 0.2], 1), (701, [], 1), (710, [3e9] * 6, 1), (711, [2.5e9] * 6, 2)]
    odd = [(None, [1.0] * 6, 1), (720, None, 1), (740, [1.0] * 6, None), (760, [1.0, None], 0), (780, [math.nan], 0), (781, [math.inf], 0)]
    return rows, odd


def _plain(rows, anchors):
    numbers = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    found = []
    for anchor, a, label in numbers:
        if anchor % anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in numbers if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and -30 * minus <= -100 * s[0] <= -90 * minus][:10]
            found += [(anchor, positive, rank, s[1], -minus, -s[0]) for rank, s in enumerate(fit, 1)]
    return sorted(found)


def test_mined_negatives_equal_a_plain_search(spark, monkeypatch):
    rows, odd = _vectors()
    # "place" and "id" clash with names that the operator uses.
    table = spark.createDataFrame([(*r, "x", 1.5) for r in rows + odd], "vec_id long, embedding array<double>, label int, place string, id double")
    for block, anchors in ((2048, 1024), (16, 7)):
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
        monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
        mined = hard_negatives.mine_hard_negatives(table.repartition(5), F.col("vec_id") % 20 == 0)
        assert sorted(map(tuple, mined.collect())) == _plain(rows, 20)


def test_distant_blocks_are_not_read(spark, monkeypatch, scratch):
    draw = np.random.default_rng(1)
    centres = np.eye(8)
    numbers = np.floor(256 * (centres[np.arange(800) // 100] + draw.normal(0, 0.01, (800, 8))))
    rows = [(i, (n / 256).tolist(), i % 2, bytes([i // 100])) for i, n in enumerate(numbers)]
    placed = spark.createDataFrame(rows, "id long, vector array<double>, label int, place binary").coalesce(1)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 20)
    hard_negatives.store_blocks(placed, 8, f"{scratch}/blocks")
    blocks, read = hard_negatives.Blocks(f"{scratch}/blocks"), []
    monkeypatch.setattr(blocks, "read", lambda name, inner=blocks.read: read.append(name) or inner(name))
    anchor = np.array([5]), np.array([1]), numbers[5:6]
    none = np.array([0])
    windows = hard_negatives.Windows(anchor, none, np.array([hard_negatives.LEAST]), np.array([hard_negatives.MOST]), True, 5)
    assert len(windows.search(blocks)) == 5
    assert len(read) <= 8, "only blocks of the anchor's own cluster are needed, of forty"


def test_no_vectors_and_no_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    for rows in (table, table.where("false")):
        assert hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0).collect() == []
