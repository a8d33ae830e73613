"""Text quality: what a document shows, weighed with what its site is like.

A logistic classifier, fitted to labelled documents, reads character and word
statistics of each whole text.  Its evidence is summed per site and per section
of a site.  Each section's share of good documents is shrunk towards its site's,
and each site's towards the overall one, the more so the fewer documents there
are; the strength follows from how much sites differ.  The document's posterior
odds are the classifier's, moved by how its section differs from the average.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columnar import filled, flat_lists, releasing, row_sums, text_slices
from salesmart.llm.groups import with_group
from salesmart.llm.shared import stored

# The classifier is fitted to about this many labelled documents, or all if fewer.
LABELLED_ROWS = 20_000
CHARACTERS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!?", b"|", b"#$%&*~^=<>{}[]\\", b"\n", b" ")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: shares of kinds of characters, word length and repetition."""
    texts = filled(texts)
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    kind = np.full(256, len(CHARACTERS), np.uint8)
    for number, characters in enumerate(CHARACTERS):
        kind[list(characters)] = number
    kinds = kind[data]
    shares = [row_sums(kinds == k, size) / np.maximum(size, 1) for k in range(len(CHARACTERS))]
    words, count = flat_lists(pc.utf8_split_whitespace(texts))
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) if len(coded) else np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(count)), count)
    distinct = np.bincount(np.unique(owner * max(1, len(coded.dictionary)) + codes) // max(1, len(coded.dictionary)), minlength=len(count))
    following = np.concatenate([codes[1:] == codes[:-1], [False]])[: len(codes)]
    repeats = row_sums(following, count) / np.maximum(count, 1)
    variety = np.log1p(distinct) / np.log1p(np.maximum(count, 1))
    return np.column_stack([*shares, np.log1p(count), size / np.maximum(count, 1), variety, repeats])


def fit_logistic(rows: np.ndarray, good: np.ndarray, steps: int = 25, ridge: float = 1.0) -> np.ndarray:
    """Weights of standardised columns and an intercept, folded into one vector for raw rows."""
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    x = np.column_stack([(rows - mean) / spread, np.ones(len(rows))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, slope)
    raw = weights[:-1] / spread
    return np.append(raw, weights[-1] - raw @ mean)


def _statistics(documents: DataFrame, key: str, text: str, levels: Sequence[str]) -> DataFrame:
    """Stored narrow table: doc, the levels as keys that tell null from text, statistics."""
    paths = [
        F.to_json(F.array(*[F.col(c).cast("string") for c in levels[: i + 1]])).alias(f"level{i}")
        for i in range(len(levels))
    ]
    rows = documents.select(F.col(key).alias("doc"), *paths, F.col(text).alias("text"))
    kept = rows.columns[:-1]

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = pa.array(list(text_statistics(part.column("text"))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), found], [*kept, "statistics"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return stored(rows.mapInArrow(run, f"{fields}, statistics array<double>"), "text-statistics")


def _log_odds(p):
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    levels: Sequence[str] = ("source", "lang"),
    label: str = "quality",
) -> DataFrame:
    """Per document: ``key``, ``evidence``, ``site``, ``quality`` and ``kept``.

    ``evidence`` is the classifier's probability of good text, ``site`` the shrunk
    share of good documents in the document's section, ``quality`` the posterior;
    ``kept`` means that it is at least a half.  ``levels`` names columns from site
    to section; null is a value like others.  ``labels`` has ``key`` and 0 or 1
    in ``label``; rows without are not used, and without two kinds of labels all
    documents count as good.  Null texts are read as empty.
    """
    table = _statistics(documents, key, text, levels)
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(label).alias("good"))
    # A draw by hash takes no more than the bound, give or take, from all tasks together.
    share = min(1.0, LABELLED_ROWS / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc"), F.lit(1_000_003)) < int(share * 1_000_003))
    rows = table.join(drawn, "doc").select("doc", "statistics", "good").toPandas().sort_values("doc")
    good = rows["good"].to_numpy(float)
    if len(set(good)) == 2:
        weights = fit_logistic(np.array(rows["statistics"].tolist()), good)
    else:
        weights = np.append(np.zeros(12), 30.0)
    terms = [F.col("statistics")[i] * float(w) for i, w in enumerate(weights[:-1])]
    odds = sum(terms, F.lit(float(weights[-1])))
    scored = table.withColumn("evidence", 1 / (1 + F.exp(-odds))).drop("statistics")
    overall = scored.agg(F.avg("evidence")).first()[0] or 0.5

    above = None
    for i in range(len(levels)):
        names = [f"level{j}" for j in range(i + 1)]
        sites = scored.groupBy(*names).agg(F.count(F.lit(1)).alias("group_size"), F.avg("evidence").alias("mean"))
        parent = F.lit(overall)
        if above is not None:
            sites = sites.join(above.select(names[-2], F.col("site").alias("parent")), names[-2])
            parent = F.col("parent")
        # Differences beyond what few documents explain tell how far to trust a site.
        noise = overall * (1 - overall)
        spread = F.avg((F.col("mean") - parent) ** 2 - noise / F.col("group_size"))
        between = max(sites.agg(spread).first()[0] or 0.0, noise / 1_000)
        weight = noise / between
        shrunk = (F.col("mean") * F.col("group_size") + weight * parent) / (F.col("group_size") + weight)
        above = stored(sites.select(names[-1], "group_size", shrunk.alias("site")), "site-quality")

    posterior = _log_odds(F.col("evidence")) + _log_odds(F.col("site")) - _log_odds(F.lit(overall))
    return with_group(scored, above, f"level{len(levels) - 1}").select(
        F.col("doc").alias(key),
        "evidence",
        "site",
        (1 / (1 + F.exp(-posterior))).alias("quality"),
        (posterior >= 0).alias("kept"),
    )
