"""Merge re-delivered invoice lines into the stored sales fact by line id.

The fact is stored keyed by InvoiceLineId.  A merge keeps every stored row
whose line id the batch does not carry and adds the batch's rows, one per
line id.  The merged result is written as a new version folder and the table
is then pointed at it, so a reader never sees a half-written table and a
failed merge leaves the previous version in place.  Merging a batch again
changes nothing, because the batch's row for each id is chosen
deterministically (the greatest row as a struct).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.storage import ensure_database, name_files, table_exists

KEY = "InvoiceLineId"


def one_row_per_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key: the greatest row, compared as a struct (deterministic)."""
    others = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max(F.struct(*others)).alias("__row"))
    return best.select(key, *[F.col(f"__row.{c}").alias(c) for c in others])


def _write_version(spark: SparkSession, df: DataFrame, database: str, name: str, location: str):
    path = f"{location}/{name}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return name_files(spark, database, name, path, df.schema)


def store_keyed(
    spark: SparkSession, batch: DataFrame, database: str, name: str, location: str
) -> DataFrame:
    """Store a first batch as the keyed table (one row per key)."""
    ensure_database(spark, database, location)
    return _write_version(spark, one_row_per_key(batch), database, name, location)


def merge_by_key(
    spark: SparkSession, batch: DataFrame, database: str, name: str, location: str
) -> DataFrame:
    """Merge ``batch`` into the stored table: replace stored keys, insert new ones."""
    ensure_database(spark, database, location)
    incoming = one_row_per_key(batch)
    if not table_exists(spark, database, name):
        return _write_version(spark, incoming, database, name, location)
    current = spark.table(f"`{database}`.`{name}`")
    kept = current.join(incoming.select(KEY), KEY, "left_anti")
    merged = kept.unionByName(incoming.select(*current.columns))
    return _write_version(spark, merged, database, name, location)
