"""From raw documents to training tokens, in five stages.

Documents of poor quality go, then exact copies, then all but one of each group of
near duplicates.  The sources are mixed to their target weights and the texts are
encoded.  Each stage is written as Parquet and read again as the next one's input.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import byte_pairs, exact_duplicates, mixing, near_duplicates, quality
from salesmart.llm.groups import without
from salesmart.llm.shared import stored

SOURCE_WEIGHTS = (5, 2, 1)


USED = ("doc_id", "text", "source", "lang")
# Rows that travel to Python at once; texts are long, and each batch is held several times.
BATCH_ROWS = "1000"


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def _under_other_names(stage):
    """Hide the columns that a stage does not use, so that none can clash with its own."""

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        _small_batches(spark)
        hidden = {name: name if name in USED else f"own{i}" for i, name in enumerate(docs.columns)}
        kept = stage(spark, docs.toDF(*hidden.values()), sf_dir)
        return kept.select(*[F.col(other).alias(name) for name, other in hidden.items()])

    return run


@_under_other_names
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    rows = near_duplicates.numbered(docs)
    labels = rows.select("doc_id", "_row").join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id")
    # Judged by row, so that documents that share an id, or have none, stand for themselves.
    judged = rows.select(F.col("_row").alias("doc_id"), "text", "source", "lang")
    scores = quality.score_quality(judged, labels.select(F.col("_row").alias("doc_id"), "quality"))
    return without(rows, stored(scores.where("NOT kept").select(F.col("doc_id").alias("_row")), "rejected"), "_row")


@_under_other_names
def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.mark_duplicates(docs).where("kept")


@_under_other_names
def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    rows = near_duplicates.numbered(docs)
    others = near_duplicates.row_components(rows).where("NOT first").select("_row")
    return without(rows, stored(others, "near-copies"), "_row")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources follow their weights."""
    return mixing.mix(docs, SOURCE_WEIGHTS, share=1.5, most=2.0)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and the bytes of text that they decode to."""
    _small_batches(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode(docs, ranks, decoded="bytes", at_once=1 << 20)
    return encoded.select("doc_id", "tokens", F.octet_length("bytes").alias("text_bytes"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", mixed_sources),
    ("byte pair encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
