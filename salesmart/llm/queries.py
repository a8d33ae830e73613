"""Ready-to-run corpus queries ``query(spark, folder)`` over a folder of exported tables.

Each query runs one operator over its whole table and reports what it did per
row.  Tokenizer files come from the folder that TOKENIZER_DIR names, unless
another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import byte_pairs, exact_duplicates, language_model, mixing, near_duplicates, nearest_neighbours, personal_data, quality, sharding, token_files, web_archives
from salesmart.llm.shared import new_folder, stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def token_positions(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and report where each one's ids lie.

    Per document, read back from the files: the number of ids before it, its own
    number with the closing id 2, and their CRC-32.
    """
    path = _tokenizer("word_bpe_49k.json", tokenizers)
    output = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, output, end_id=2)
    return token_files.read_token_files(spark, output).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents to byte-level BPE ids, decode them, and report both sides' digests."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken", tokenizers)
    encoded = byte_pairs.encode(_table(spark, folder, "documents"), ranks, decoded="bytes")
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def exact_duplicates_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the one of its equals that stays, the one with the largest id."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    marked = exact_duplicates.mark_duplicates(documents, largest=True)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources at weights 5, 2 and 1 in turn to one and a half times their words.

    Per document: its words, its source's words and target, and the words taken.
    """
    documents = _table(spark, folder, "documents")
    sized = stored(documents.select("doc_id", "source", mixing.word_count("text").alias("size")), "sizes")
    sources = mixing.weights_in_turn(mixing.source_sizes(sized), (5, 2, 1))
    targets = mixing.target_sizes(sources, share=1.5, most=2.0)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.with_copies(sized, targets).select("doc_id", "size", "source_size", "target", taken)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and report each page's record."""
    output = new_folder(spark, "archives")
    web_archives.write_archives(_table(spark, folder, "pages"), output)
    return web_archives.merged_index(spark, output).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "time"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of five-word shingles and its component of near duplicates."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text's evidence of quality, its site's, both together, and whether it stays."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest other vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many emails, addresses, cards and telephone numbers it holds, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    kinds = F.transform("checked", lambda s: s["kind"])
    counts = [
        (F.size("checked") - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}")
        for number, kind in enumerate(personal_data.PATTERNS)
    ]
    every = personal_data.span_text(F.array_sort(F.concat("checked", "added")))
    digest = F.sha2(personal_data.span_text(F.col("checked")), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), every.alias("spans"))


def document_likelihood(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how probable its subwords are given those around them."""
    return language_model.score_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json", tokenizers))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 contiguous shards of nearly equal bytes and report each one's place."""
    placed = sharding.balanced_shards(_table(spark, folder, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
