"""Balanced shards against a plain running sum, on small made-up documents."""

import random
import zlib

from salesmart.llm import sharding

SCHEMA = "doc_id long, text string, size string, shard string"


def _documents():
    draw = random.Random(2)
    rows = [(draw.randrange(500), draw.choice(("ä", "x")) * draw.randrange(300), "clash", "clash") for _ in range(900)]
    rows += [rows[0]] * 300 + [(None, None, None, None)] * 3 + [(7, "", None, None), (8, "long " * 400_000, None, None)]
    return rows


def _plain(rows, shards):
    sized = [(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _, _ in rows]
    sized.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[1]))
    total, before, placed, slots = sum(r[1] for r in sized), 0, [], {}
    for row in sized:
        shard = (2 * before + row[1]) * shards // (2 * total)
        slots[shard] = slots.get(shard, -1) + 1
        placed.append((*row, shard, slots[shard]))
        before += row[1]
    return placed


def test_shards_equal_a_plain_running_sum(spark):
    rows = _documents()
    for some in (rows, rows[:900]):
        table = spark.createDataFrame(some, SCHEMA).repartition(6)
        found = sharding.balanced_shards(table, 5).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, _plain(some, 5)))
    sizes = [sum(r.size for r in found if r.shard == shard) for shard in range(5)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in found)


def test_written_shards_hold_the_rows_placed_in_them(spark, scratch):
    table = spark.createDataFrame(_documents()[:900], SCHEMA).drop("shard")
    placed = sharding.balanced_shards(table, 4)
    sharding.write_shards(table, placed, f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards")
    assert written.columns == ["doc_id", "text", "size", "shard"]
    count = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}
    assert {r.shard: r["count"] for r in written.groupBy("shard").count().collect()} == count


def test_no_documents(spark, scratch):
    table = spark.createDataFrame([], SCHEMA).drop("shard")
    placed = sharding.balanced_shards(table, 4)
    assert placed.collect() == []
    sharding.write_shards(table, placed, f"{scratch}/none")
