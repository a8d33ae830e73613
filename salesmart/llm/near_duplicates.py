"""Near duplicates: documents whose sets of word shingles have a high Jaccard similarity.

The join orders every document's shingles from rare to frequent.  Two similar
documents must share a shingle within their first few, the prefix, so only
documents that share one are compared.

1. Documents with equal sets become one, so copies cost nothing further.
2. The shingles travel as packed arrays to be counted.  Only those in more than
   one document return; a document whose prefix holds none of them has no
   partner.  Shingles of more than about a hundredth of the documents are known
   from a first pass and need not meet in one task.
3. Documents that are connected by prefix shingles form a family.  Families are
   joined in blocks of bounded size, with length, positional and suffix filters
   before each pair's overlap is counted, once.
4. Components of the links give each document its class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columnar import filled, flat_lists, releasing, text_slices
from salesmart.llm.components import connected_components
from salesmart.llm.groups import with_group
from salesmart.llm.shared import stored

BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = r"[\x20\x09-\x0D]+"
BUCKETS = 256
HOT_SHARE = 100
BLOCK = 1_000
PARTS = 16
TEXT_AT_ONCE = 4 << 20


def shingle_sets(texts: pa.Array, words: int = 5) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles.

    Words stand between ASCII white space, A-Z in lower case.  A text with fewer
    words is one shingle; one without words has none.
    """
    tokens, per_text = flat_lists(pc.split_pattern_regex(filled(texts), SPACE))
    keep = pc.not_equal(tokens, "")
    kept = keep.to_numpy(zero_copy_only=False).astype(np.int64)
    sums = np.concatenate([[0], np.cumsum(kept)])
    ends = sums[np.cumsum(per_text)] if len(per_text) else np.empty(0, np.int64)
    coded = tokens.filter(keep).dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.lower()) for w in distinct), np.uint64, len(distinct))
    flat = hashes[coded.indices.to_numpy(zero_copy_only=False)] if len(coded) else hashes
    sets, start = [], 0
    for end in ends:
        own = flat[start:end]
        size = min(words, len(own))
        found = np.full(len(own) - size + 1 if size else 0, np.uint64(size))
        for k in range(size):
            found = (found ^ own[k : len(own) - size + 1 + k]) * BASE
            found ^= found >> np.uint64(32)
        sets.append(np.unique(found))
        start = end
    return sets


def _least_overlap(a, b, percent: int):
    """Fewest common shingles with which sets of sizes a and b reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def _prefix(size, percent: int):
    """How many of a set's first shingles must hold one of every similar set's."""
    return size + (-percent * size // 100) + 1


def _sizes(documents: DataFrame, words: int) -> DataFrame:
    """Stored rows (doc, own, set_id, n_shingles), and rows (shingle, found) of locally frequent shingles."""

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                ids = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                shingles, found = np.unique(np.concatenate(sets), return_counts=True)
                often = found > max(4, len(sets) // HOT_SHARE)
                none = pa.nulls(int(often.sum()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.chunked_array([part.column("doc"), none.cast(pa.int64())]).combine_chunks(),
                        pa.chunked_array([part.column("own"), none.cast(pa.int64())]).combine_chunks(),
                        pa.array(ids + [None] * len(none), pa.binary()),
                        pa.array(np.concatenate([[len(s) for s in sets], np.zeros(len(none))]).astype(np.int64)),
                        pa.array(np.concatenate([np.zeros(len(sets), np.int64), shingles[often].view(np.int64)])),
                        pa.array(np.concatenate([np.zeros(len(sets)), found[often]]).astype(np.int64)),
                    ],
                    ["doc", "own", "set_id", "n_shingles", "shingle", "found"],
                )

    return stored(documents.mapInArrow(run, "doc long, own long, set_id binary, n_shingles long, shingle long, found long"), "shingle-sets")


def _codes(shingles: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Shingles as numbers whose order goes from rare to frequent."""
    often = np.minimum(np.log2(np.maximum(documents, 1)).astype(np.uint64), np.uint64(31))
    bucket, rest = shingles % np.uint64(BUCKETS), shingles >> np.uint64(32)
    return (often << np.uint64(58)) | (bucket << np.uint64(32)) | rest


def _shared_shingles(documents: DataFrame, hot: DataFrame, words: int, percent: int) -> DataFrame:
    """Documents that may have a partner: ``doc``, ``size`` and the ``codes`` of shared shingles in order."""
    spark = documents.sparkSession
    table = np.array([(r.shingle, r.found) for r in hot.collect()], np.int64).reshape(-1, 2)
    table = table[np.argsort(table[:, 0].view(np.uint64))]
    known = spark.sparkContext.broadcast((table[:, 0].view(np.uint64).copy(), table[:, 1].copy()))
    names = ["bucket", "slice", "owners", "shingles", "docs", "sizes"]
    schema = "bucket int, slice long, owners binary, shingles binary, docs binary, sizes binary"

    @releasing
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts = known.value
        for batch in batches:
            for part in text_slices(batch, "text", TEXT_AT_ONCE):
                docs = part.column("doc").to_numpy(zero_copy_only=False).astype(np.int64)
                sets = shingle_sets(part.column("text"), words)
                sizes = np.array([len(s) for s in sets], np.int64)
                flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
                name = xxhash.xxh3_64_intdigest(docs.tobytes()) >> 1
                place = np.minimum(np.searchsorted(frequent, flat), max(len(frequent) - 1, 0))
                is_hot = frequent[place] == flat if len(frequent) else np.zeros(len(flat), bool)
                codes = _codes(flat[is_hot], counts[place[is_hot]])
                rows = [(name % BUCKETS, name, owner[is_hot].tobytes(), codes.tobytes(), docs.tobytes(), sizes.tobytes())]
                flat, owner = flat[~is_hot], owner[~is_hot]
                bucket = (flat % np.uint64(BUCKETS)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
                flat, owner = (flat[order] >> np.uint64(32)).astype(np.uint32), owner[order]
                for b in range(BUCKETS):
                    if cuts[b] < cuts[b + 1]:
                        own = slice(cuts[b], cuts[b + 1])
                        rows.append((b, name, owner[own].tobytes(), flat[own].tobytes(), None, None))
                types = (pa.int32(), pa.int64(), *[pa.binary()] * 4)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = defaultdict(list)
        for batch in batches:
            kept = batch.filter(pc.is_valid(batch.column("docs")))
            if kept.num_rows:
                yield kept
            for row in batch.filter(pc.is_null(batch.column("docs"))).select(names[:4]).to_pylist():
                asked[row["bucket"]].append((row["slice"], np.frombuffer(row["owners"], np.uint16), np.frombuffer(row["shingles"], np.uint32)))
        for bucket, parts in asked.items():
            flat = np.concatenate([p[2] for p in parts])
            _, place, found = np.unique(flat, return_inverse=True, return_counts=True)
            found = found[place]
            codes = _codes((flat.astype(np.uint64) << np.uint64(32)) | np.uint64(bucket), found)
            at, rows = 0, []
            for name, owners, own in parts:
                here = slice(at, at + len(own))
                shared = found[here] > 1
                if shared.any():
                    rows.append((bucket, name, owners[shared].tobytes(), codes[here][shared].tobytes(), None, None))
                at += len(own)
            if rows:
                types = (pa.int32(), pa.int64(), *[pa.binary()] * 4)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    @releasing
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                slices[row["slice"]].append(row)
        for rows in slices.values():
            (head,) = (r for r in rows if r["docs"] is not None)
            docs, sizes = np.frombuffer(head["docs"], np.int64), np.frombuffer(head["sizes"], np.int64)
            owner = np.concatenate([np.frombuffer(r["owners"], np.uint16) for r in rows]).astype(np.int64)
            codes = np.concatenate([np.frombuffer(r["shingles"], np.uint64) for r in rows]).view(np.int64)
            order = np.lexsort((codes, owner))
            owner, codes = owner[order], codes[order]
            shared = np.bincount(owner, minlength=len(docs))
            open_docs = sizes - shared < _prefix(sizes, percent)
            open_docs &= shared > 0
            offsets = np.concatenate([[0], np.cumsum(shared[open_docs])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.array(codes[open_docs[owner]]))
            yield pa.RecordBatch.from_arrays([pa.array(docs[open_docs]), pa.array(sizes[open_docs]), lists], ["doc", "size", "codes"])

    counted = documents.mapInArrow(send, schema).repartitionById(BUCKETS, F.col("bucket")).mapInArrow(count, schema)
    return counted.repartition("slice").mapInArrow(gather, "doc long, size long, codes array<long>")


def _families(candidates: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of documents connected by shingles in their prefixes."""
    unshared = F.col("size") - F.size("codes")
    prefix = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    first = F.slice("codes", F.lit(1), (prefix - unshared).cast("int"))
    rows = stored(candidates.select("doc", F.explode(first).alias("code")), "prefixes")
    lists = rows.groupBy("code").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("group_size"))
    met = with_group(rows, stored(lists.where("group_size > 1"), "prefix-lists"), "code")
    return connected_components(met.where("first <> doc").select(F.col("doc").alias("a"), F.col("first").alias("b")))


def join_block(docs: np.ndarray, sizes: np.ndarray, codes: list[np.ndarray], block: np.ndarray, percent: int) -> np.ndarray:
    """Link similar documents of one block; returns the smallest linked document of each.

    With two different numbers in ``block``, only pairs across them are compared.
    """
    order = np.lexsort((docs, sizes))
    docs, sizes, block, codes = docs[order], sizes[order], block[order], [codes[i] for i in order]
    shared = np.array([len(c) for c in codes])
    flat, owner = np.concatenate(codes), np.repeat(np.arange(len(docs)), shared)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(shared) - shared, shared) + (sizes - shared)[owner]
    parts = np.bincount(owner * PARTS + (flat & (PARTS - 1)), minlength=len(docs) * PARTS).reshape(-1, PARTS)
    by_code = np.argsort(flat, kind="stable")
    sorted_codes, owners, places = flat[by_code], owner[by_code], place[by_code]
    prefix, two = _prefix(sizes, percent), len(np.unique(block)) > 1
    label = np.arange(len(docs))
    for x, own in enumerate(codes):
        low, high = np.searchsorted(sorted_codes, own, "left"), np.searchsorted(sorted_codes, own, "right")
        spans = high - low
        hits = np.repeat(low - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        other, at_other = owners[hits], places[hits]
        at_own = np.repeat(np.arange(len(own)) + sizes[x] - len(own), spans)
        # Length and prefix: earlier, so not larger, documents that are large enough.
        fits = (other < x) & (100 * sizes[other] >= percent * sizes[x])
        if two:
            fits &= block[other] != block[x]
        met = fits & (at_own < prefix[x]) & (at_other < prefix[other])
        found, first = np.unique(other[met], return_index=True)
        if not len(found):
            continue
        # Position: what follows the first common shingle must suffice.
        needed = _least_overlap(sizes[x], sizes[found], percent)
        rest = np.minimum(sizes[x] - at_own[met][first], sizes[found] - at_other[met][first])
        # Suffix: cut by hash into parts, whose sizes bound the overlap.
        bound = np.minimum(parts[found], parts[x]).sum(axis=1)
        likely = found[(rest >= needed) & (bound >= needed)]
        if not len(likely):
            continue
        overlap = np.bincount(other[fits], minlength=len(docs))[likely]
        linked = likely[100 * overlap >= percent * (sizes[x] + sizes[likely] - overlap)]
        if len(linked):
            groups = np.unique(label[np.append(linked, x)])
            label[np.isin(label, groups)] = groups[0]
    least = np.full(len(docs), np.iinfo(np.int64).max)
    np.minimum.at(least, label, docs)
    out = np.empty_like(docs)
    out[order] = least[label]
    return out


def _links(candidates: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar documents of every family."""
    sizes = families.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    members = with_group(families, stored(sizes, "family-sizes"), "component")
    blocks = F.ceil(F.col("group_size") / BLOCK).cast("int")
    small = F.col("group_size") <= BLOCK
    bins = max(1, families.count() // BLOCK)
    dealt = (
        candidates.join(members.withColumnRenamed("node", "doc"), "doc")
        .withColumn("block", F.when(small, 0).otherwise(F.pmod(F.xxhash64("doc"), blocks)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(small, 0).otherwise(blocks - 1))))
        .withColumn("family", F.when(small, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component")))
        .withColumn("pair", F.struct(small.alias("small"), F.least("block", "other"), F.greatest("block", "other")))
    )

    def join(table: pa.Table) -> pa.Table:
        docs, size, block = (table.column(c).to_numpy() for c in ("doc", "size", "block"))
        codes = [np.asarray(c.values) for c in table.column("codes").combine_chunks()]
        least = join_block(docs, size, codes, block, percent)
        return pa.table({"a": docs[least != docs], "b": least[least != docs]})

    packed = dealt.select("family", "pair", "doc", "size", "block", "codes")
    return packed.groupBy("family", "pair").applyInArrow(join, "a long, b long")


def numbered(documents: DataFrame) -> DataFrame:
    """``documents``, stored with a number ``_row`` that no two rows share."""
    return stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """Per row: ``key``, ``n_shingles`` and ``component_id``."""
    rows = numbered(documents.select(key, text))
    return row_components(rows, key, text, words, percent).select(key, "n_shingles", "component_id")


def row_components(
    rows: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """Per row of a :func:`numbered` table: ``_row``, ``key``, ``n_shingles``, ``component_id`` and ``first``.

    Rows link when the Jaccard similarity of their shingle sets is at least
    ``percent`` hundredths; the component's id is its smallest key, and ``first``
    tells one row of it that has this key.  Texts without words, null ones
    included, link with nothing.  Keys are integers; they may repeat or be null,
    and a component has a null id only if all its keys are null.
    """
    rows = rows.select(F.col("_row").alias("doc"), F.col(key).cast("long").alias("own"), F.col(text).alias("text"))
    found = _sizes(rows, words)
    sets = found.where("found = 0").select("doc", "own", "set_id", "n_shingles")
    total = sets.count()
    hot = found.where("found > 0").groupBy("shingle").agg(F.sum("found").alias("found"))
    hot = hot.where(F.col("found") > total // (2 * HOT_SHARE))
    equal = sets.where("set_id IS NOT NULL").groupBy("set_id")
    # Rows without a key come after all others.
    head = F.min(F.struct(F.col("own").isNull().alias("unnamed"), "own", "doc")).alias("head")
    groups = stored(equal.agg(F.min("doc").alias("first"), head, F.count(F.lit(1)).alias("group_size")), "equal-sets")
    copies = with_group(sets, groups.where("group_size > 1").drop("head"), "set_id").where("doc <> first").select("doc")
    single = rows.select("doc", "text").join(stored(copies, "copies"), "doc", "left_anti")
    candidates = stored(_shared_shingles(single, hot, words, percent), "candidates")
    links = _links(candidates, _families(candidates, percent), percent)
    linked = connected_components(links).withColumnRenamed("node", "first")
    classes = groups.join(linked, "first", "left").where("group_size > 1 OR component IS NOT NULL")
    classes = stored(classes.withColumn("component", F.coalesce("component", "first")), "linked-sets")
    heads = classes.groupBy("component").agg(F.min("head").alias("least"), F.count(F.lit(1)).alias("members"))
    classes = with_group(classes, stored(heads, "heads"), "component", "members").select("set_id", "group_size", "least")
    return with_group(sets, stored(classes, "classes"), "set_id").select(
        F.col("doc").alias("_row"),
        F.col("own").alias(key),
        "n_shingles",
        F.when(F.col("least").isNull(), F.col("own")).otherwise(F.col("least.own")).alias("component_id"),
        F.coalesce(F.col("least.doc") == F.col("doc"), F.lit(True)).alias("first"),
    )
