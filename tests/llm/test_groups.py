"""Duplicates, mixing, quality and neighbours against brute force, on small made-up rows."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import exact_duplicates, groups, mixing, near_duplicates, nearest_neighbours, quality


def _texts():
    draw = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    rows = [None, "", "   ", "One two", "one TWO", "ö ö ö ö ö ö"]
    for _ in range(25):
        base = draw.choices(words, k=draw.randrange(5, 120))
        for _ in range(draw.randrange(1, 8)):
            copy = list(base)
            for _ in range(draw.randrange(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy))
    return rows


def _documents(spark, texts):
    rows = [(i, t, "a" if i % 3 else None, i) for i, t in enumerate(texts)]
    # "component" and "group_size" clash with names that the operators use.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, group_size int")


def test_near_duplicate_components_equal_all_pairs(spark):
    texts = _texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and sets[b] and 100 * len(x & sets[b]) >= 75 * len(x | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if v == high else v for v in label]
    found = near_duplicates.near_duplicates(_documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), label[i]) for i, s in enumerate(sets)
    }


def test_blocks_of_one_family_find_the_same_links(spark, monkeypatch):
    texts = _texts()
    whole = {tuple(r) for r in near_duplicates.near_duplicates(_documents(spark, texts)).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    assert {tuple(r) for r in near_duplicates.near_duplicates(_documents(spark, texts)).collect()} == whole


def test_repeated_rows_and_null_keys_have_one_first_row_per_component(spark):
    base = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(base), " ".join([*base[:-1], "x"]), "one two three four five six"
    rows = [(5, text), (5, text), (None, near), (3, near), (None, other), (None, other), (7, "alone"), (7, "alone"), (None, "")]
    # One row per partition, so that each row is a slice of its own.
    documents = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    table = near_duplicates.numbered(documents)
    found = near_duplicates.row_components(table).join(table.select("_row", "text"), "_row").collect()
    component = {text: 3, near: 3, other: None, "alone": 7, "": None}
    assert len(found) == len(rows) and all(r.component_id == component[r.text] for r in found)
    firsts = sorted((r.text, r.doc_id) for r in found if r["first"])
    assert firsts == [("", None), ("alone", 7), (other, None), (near, 3)]
    left = corpus_pipeline.dissimilar_documents(spark, documents, "")
    assert left.columns == documents.columns and sorted(r.text for r in left.collect()) == [t for t, _ in firsts]


def test_exact_duplicates_keep_one_of_each_text(spark):
    texts = ["a", "b", "a", None, "", "a" * 5000, "a" * 5000 + "b", "a"]
    rows = exact_duplicates.mark_duplicates(_documents(spark, texts), largest=True).collect()
    same = defaultdict(list)
    for i, text in enumerate(texts):
        same[text or ""].append(i)
    for r in rows:
        group = same[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), max(group) == r.doc_id)


def test_repeated_rows_and_null_keys_keep_one_of_each_text(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "b"), (None, "b"), (None, "c"), (3, "c"), (3, "c"), (4, "d"), (None, "e")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for largest, owner in ((False, 1), (True, 2)):
        marked = exact_duplicates.mark_duplicates(documents, largest=largest).collect()
        assert len(marked) == len(rows)
        kept = sorted((r.text, r.doc_id) for r in marked if r.kept)
        assert kept == [("a", owner), ("b", None), ("c", 3), ("d", 4), ("e", None)]


def test_trie_over_its_budget_spills_and_forgets_nothing():
    draw, trie, wanted = random.Random(2), exact_duplicates.PatriciaTrie(budget=5_000), {}
    for i in range(3_000):
        text = bytes(draw.choices(b"abc", k=draw.randrange(9))) * draw.randrange(1, 4)
        trie.insert(text, i)
        least, copies = wanted.get(text, (i, 0))
        wanted[text] = (least, copies + 1)
    found = list(trie.items())
    assert {t: (owner, copies) for t, owner, copies in found} == wanted and len(found) == len(wanted)


def test_trie_spills_below_a_text_that_all_others_continue():
    draw, trie = random.Random(3), exact_duplicates.PatriciaTrie(budget=20_000)
    wanted = {b"header": (0, 1)}
    wanted |= {b"header" + draw.randbytes(100): (i, 1) for i in range(1, 2_000)}
    for text, (owner, copies) in wanted.items():
        trie.insert(text, owner, copies)
        assert trie.held <= 20_000 + 1_000
    found = list(trie.items())
    assert {text: (owner, copies) for text, owner, copies in found} == wanted and len(found) == len(wanted)


def test_mix_follows_weights_and_repeats(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(["w"] * draw.randrange(1, 30)), draw.choice(["a", "b", "c", None])) for i in range(4000)]
    documents = spark.createDataFrame([*rows, (None, None, "empty")], "doc_id long, text string, source string")
    sized = documents.select("doc_id", "source", mixing.word_count("text").alias("size"))
    targets = mixing.target_sizes(mixing.weights_in_turn(mixing.source_sizes(sized), (5, 2, 1)), 1.5, 2.0)
    total = sum(len(t.split()) for _, t, _ in rows)
    by_source = {r.source: r for r in targets.collect()}
    assert abs(sum(r.target for r in by_source.values()) - 1.5 * total) < 1e-6 * total
    assert [by_source[s].weight for s in ("a", "b", "c", "empty", None)] == [5, 2, 1, 5, 2]
    taken = mixing.with_copies(sized, targets).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n"))
    for r in taken.collect():
        assert r.n <= 2 * by_source[r.source].source_size
        assert abs(r.n - by_source[r.source].target) <= 0.1 * by_source[r.source].target
    mixed = mixing.mix(documents, (5, 2, 1), 1.5, 2.0)
    assert mixed.columns == documents.columns and mixed.exceptAll(mixing.mix(documents, (5, 2, 1), 1.5, 2.0)).isEmpty()


def test_quality_tells_held_out_junk_from_prose(spark):
    draw = random.Random(4)
    rows = []
    for i in range(600):
        words = ["".join(draw.choices("aeinrst", k=draw.randrange(2, 8))) for _ in range(40)]
        junk = i % 5 == 0
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if junk else " ".join(words) + ".", f"s{i % 7}", "en"))
    documents = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 600, 2)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.score_quality(documents, labels).collect()}
    assert len(kept) == 601
    assert np.mean([kept[i] == (i % 5 > 0) for i in range(1, 600, 2)]) > 0.98


def test_few_vectors_are_searched_exactly(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(60, 8)).round(1)
    vectors[7] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(100, None), (120, [0.0] * 8), (140, [1.0, None] * 4), (160, [float("nan")] * 8), (180, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 5).orderBy("rank").collect():
        found[r.query_id].append(r.vec_id)
    for q in (0, 20, 40):
        scores = (vectors * vectors[q]).sum(axis=1)
        assert found[q] == [i for i in np.lexsort((np.arange(60), -scores)) if i != q][:5]
    assert set(found) == {0, 20, 40}


def test_learned_parts_reach_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "PART_ROWS", 150)
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(12, 16)) * 3
    vectors = centres[draw.integers(0, 12, 1500)] + draw.normal(size=(1500, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).collect():
        found[r.query_id].add(r.vec_id)
    hits = []
    for q in range(0, 1500, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits.append(len(found[q] & set(np.argsort(-scores)[:10])) / 10)
    assert np.mean(hits) >= 0.9


def test_large_groups_join_like_small_ones(spark, monkeypatch):
    monkeypatch.setattr(groups, "SMALL_TABLE", 2)
    monkeypatch.setattr(groups, "LARGE_GROUPS", 4)
    keys = ["hot"] * 50 + [f"k{i}" for i in range(20)] + [None]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, key string")
    table = rows.where("key IS NOT NULL").groupBy("key").agg(F.count("id").alias("group_size"), F.min("id").alias("first"))
    found = groups.with_group(rows, table, "key").collect()
    assert {r.id: r["first"] for r in found} == {i: None if k is None else keys.index(k) for i, k in enumerate(keys)}
    assert len(found) == len(keys)


def test_empty_tables_give_empty_groups(spark):
    none = _documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert exact_duplicates.mark_duplicates(none).isEmpty()
    assert mixing.mix(none, (1,), 1.0, 2.0).isEmpty()
    assert quality.score_quality(none, labels, levels=("source",)).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours.nearest_neighbours(vectors, F.lit(True)).isEmpty()
