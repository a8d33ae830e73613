"""Bring a stored star up to date with a new delivery, rewriting only what changed.

Each star table is stored in parts, by ranges of its id.  A new delivery's star is
compared with the stored one through digests, first by blocks of neighbouring ids and
then, within the blocks that differ, id by id, so that unchanged rows are not shuffled
for it.  The parts that hold a changed id are written to new files and the table is
pointed at them; all other files stay in use, and running readers keep theirs.

After a stop some parts may still be old.  Applying the delivery again finds and rewrites
them, and once everything matches it changes nothing.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.storage import ensure_database
from salesmart.session import kept

KEYS = {
    "dim_employee": "EmployeeId",
    "dim_customer": "CustomerId",
    "dim_track": "TrackId",
    "dim_invoice": "InvoiceId",
    "dim_date": "idDate_dim",
    "fact_sales": "InvoiceLineId",
}
PART = "id_range"
# Neighbouring ids of one part: a few hundred megabytes of sales.
PART_IDS = 5_000_000
BLOCK = "id_block"
# Blocks of a part that are compared before single ids are.
PART_BLOCKS = 100


def _in_parts(df: DataFrame, name: str, width: int) -> DataFrame:
    """Add the number of the part that holds a row; rows without an id have part -1."""
    return df.withColumn(PART, F.coalesce(F.floor(F.col(KEYS[name]) / width), F.lit(-1)))


def _in_blocks(df: DataFrame, name: str, width: int) -> DataFrame:
    """Add the number of a row's block, a small range of neighbouring ids; rows without an id have block -1."""
    return df.withColumn(BLOCK, F.coalesce(F.floor(F.col(KEYS[name]) / max(1, width // PART_BLOCKS)), F.lit(-1)))


def _write_parts(df: DataFrame, folder: str) -> dict[int, str]:
    """Write rows to a new folder; returns the folder of each part.

    Each task writes its rows of a part to a file of its own, so no part has to fit in a task.
    """
    df.write.partitionBy(PART).parquet(folder)
    return {r[0]: f"{folder}/{PART}={r[0]}" for r in df.sparkSession.read.schema(f"{PART} long").parquet(folder).distinct().collect()}


def _point(spark: SparkSession, table: str, folders: dict[int, str], emptied: set[int] = frozenset()) -> None:
    """Make the given parts of a stored table those in ``folders``; drop the names of emptied ones."""
    known = {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    added = [f"PARTITION ({PART}={part}) LOCATION '{folder}'" for part, folder in folders.items() if part not in known]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
    for part in known & set(folders):
        spark.sql(f"ALTER TABLE {table} PARTITION ({PART}={part}) SET LOCATION '{folders[part]}'")
    for part in known & emptied:
        spark.sql(f"ALTER TABLE {table} DROP PARTITION ({PART}={part})")
    spark.catalog.refreshTable(table)


def store_star(spark: SparkSession, frames: dict[str, DataFrame], database: str, location: str, width: int = PART_IDS) -> None:
    """Store a first delivery's star tables in parts, replacing tables of these names."""
    ensure_database(spark, database, location)
    for name, df in frames.items():
        folders = _write_parts(_in_parts(df, name, width), f"{location}/{name}/v-{uuid.uuid4().hex}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        table = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} ({columns}, {PART} bigint) USING parquet PARTITIONED BY ({PART}) LOCATION '{location}/{name}'")
        _point(spark, table, folders)


def _differing(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``keys`` whose rows differ, repeats counted and NULLs equal, with how many rows each side has.

    New rows add two differently seeded 64-bit hashes and stored rows take theirs off, so
    that equal rows leave 0 in any order, and both sides meet in one shuffle.
    """
    columns = [F.col(c) for c in new.columns if c not in (PART, BLOCK)]
    # A hash skips NULLs, so which columns are NULL is hashed as well.
    missing = functools.reduce(Column.__add__, [c.isNull().cast("long") * 2**i for i, c in enumerate(columns)])
    hashes = [F.xxhash64(F.lit(seed), missing, *columns) for seed in (1, 2)]
    # Sums of 32-bit halves have room for two billion rows of one key.
    halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(0xFFFFFFFF))]
    names = [f"half{i}" for i in range(len(halves))]
    sides = [
        df.select(*keys, F.lit(side).alias("side"), *[(half * side).alias(n) for n, half in zip(names, halves)])
        for df, side in ((stored.select(*new.columns), -1), (new, 1))
    ]
    summed = sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        F.count_if(F.col("side") < 0).alias("stored"), F.count_if(F.col("side") > 0).alias("new"), *[F.sum(n).alias(n) for n in names]
    )
    return summed.where(" OR ".join(["stored != new", *[f"{n} != 0" for n in names]])).select(*keys, "stored", "new")


def changed_ids(stored: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """``id``, its part, and ``change``: 'insert', 'delete' or 'update' from stored to new."""
    change = F.when(F.col("stored") == 0, "insert").when(F.col("new") == 0, "delete").otherwise("update")
    return _differing(stored, new, [KEYS[name], PART]).select(F.col(KEYS[name]).alias("id"), PART, change.alias("change"))


def apply_delivery(spark: SparkSession, frames: dict[str, DataFrame], database: str, location: str, width: int = PART_IDS) -> DataFrame:
    """Update the star stored in ``database`` to ``frames``, the star of a new delivery.

    Returns one row per changed id: ``table_name``, ``id``, ``change``.  ``width`` must
    be that of :func:`store_star`.
    """
    changes = []
    for name, df in frames.items():
        table = f"`{database}`.`{name}`"
        new = _in_parts(df, name, width)
        stored = _in_blocks(spark.table(table), name, width)
        # At most one row per block, each of tens of thousands of ids.
        differing = _differing(stored, _in_blocks(new, name, width), [PART, BLOCK]).collect()
        parts = {r[PART] for r in differing}
        folder = f"{location}/{name}/v-{uuid.uuid4().hex}"
        folders = _write_parts(new.where(F.col(PART).isin(list(parts))), folder)
        written = _in_blocks(spark.read.schema(new.schema).parquet(folder), name, width)
        touched = F.col(PART).isin(list(parts)) & F.col(BLOCK).isin([r[BLOCK] for r in differing])
        found = kept(changed_ids(stored.where(touched), written.where(touched), name), f"changes-{name}")
        changes.append(found.select(F.lit(name).alias("table_name"), "id", "change"))
        if parts:
            _point(spark, table, folders, parts - set(folders))
    return functools.reduce(DataFrame.unionByName, changes)
