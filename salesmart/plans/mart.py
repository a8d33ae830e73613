"""The stored star that reports read: each table built once per input, reused until it changes.

Reports scan the stored fact and dimension tables instead of re-joining the
source tables on every run, which is how the model is meant to be used: the
load-and-model chain runs once, the dashboard queries many times.  A table is stored
when a report first reads it, so none is built that no report needs.

Each stored star belongs to one state of its source files, told by a fingerprint
(path, size, modification time).  A run whose sources still match reuses it; after
any change a new star is built beside the old one, which running reports go on
reading.  A table gets its name last, so one that stopped half-way is stored again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.staging import STAR_TABLES
from salesmart.plans.star import StarModel
from salesmart.plans.storage import store_table, table_exists
from salesmart.schemas import TABLES
from salesmart.session import PART_BYTES, spread_shuffles, workspace
from salesmart.sources.tables import TableReader, table_bytes

# The stored fact carries its invoice key with NULLs replaced by a hash of the
# row.  Bucketing on that column co-locates the fact with the date and invoice
# dimensions (bucketed alike on the invoice key), while lines without an
# invoice spread over all buckets instead of filling one.
DATE_BUCKET = "date_bucket_key"
MART_BUCKETS = {"fact_sales": DATE_BUCKET, "dim_date": "idDate_dim", "dim_invoice": "InvoiceId"}
# Bumped whenever the stored layout changes, so an older stored star is rebuilt.
LAYOUT_VERSION = "3"


def source_fingerprint(spark: SparkSession, root: str) -> str:
    """Hash of (file, size, modification time) of every source table's files.

    Two listings, each fetched as one text, cover all tables.
    """
    jvm = spark._jvm
    tables = f"{root.rstrip('/')}/{{{','.join(sorted(TABLES))}}}.parquet"
    listed = []
    for pattern in (tables, f"{tables}/*"):
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
        listed.append(jvm.scala.Predef.genericWrapArray(found).mkString("\n"))
    # Reading a file may change its access time, which says nothing about its contents.
    return hashlib.sha256(re.sub(r"access_time=\d+", "", "".join(listed)).encode()).hexdigest()


def bucket_count(spark: SparkSession, source_bytes: int) -> int:
    """Buckets for a fact built from so many bytes of lines: one per ``PART_BYTES``.

    A bucketed join reads a bucket in one task, which adaptive execution cannot split.
    At least the session's shuffle partitions, at most as many as Spark allows.
    """
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(least, -(-source_bytes // PART_BYTES)), most)


@dataclass
class StoredStar(StarModel):
    """A star whose tables ``keep`` stores, given their name and how to build them."""

    keep: Callable[[str, Callable[[], DataFrame]], DataFrame] | None = None

    def _get(self, name, build):
        return super()._get(name, (lambda: self.keep(name, build)) if name in STAR_TABLES else build)


def stored_star(spark: SparkSession, root: str) -> StarModel:
    """A model over the stored star for ``root``, which stores each table on first use."""
    tag = f"{LAYOUT_VERSION}:{source_fingerprint(spark, root)}"
    source_bytes = table_bytes(spark, root, "invoice_line")
    spread_shuffles(spark, source_bytes)
    version = hashlib.sha256(tag.encode()).hexdigest()[:12]
    database, location = (f"{part}_{version}" for part in workspace(spark, "mart", root))
    count = bucket_count(spark, source_bytes)

    def keep(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if table_exists(spark, database, name):
            return spark.table(f"`{database}`.`{name}`")
        df, key = build(), MART_BUCKETS.get(name)
        if key == DATE_BUCKET:
            df = df.withColumn(key, F.coalesce(F.col("Date_dim_idDate_dim"), F.xxhash64(*[F.col(c) for c in df.columns])))
        elif key:
            # Dimension rows without a key can never be joined; they are not stored here.
            df = df.where(F.col(key).isNotNull())
        return store_table(spark, df, database, name, location, bucket_by=key, buckets=count)

    return StoredStar(TableReader(spark, root), stored=True, bucket_key=DATE_BUCKET, keep=keep)
