"""Store results as named catalog tables and drop tables that are no longer needed.

Tables are Parquet files at an explicit folder (normally under the session's
shared ``spark.checkpoint.dir``) and registered in the session catalog under a
database, so later jobs read them with ``spark.table``.  Writing the files of
a table is one Spark job.  Every write takes a new folder and the name is pointed at
it at the end: running readers keep the files they started with, and a write that stops
half-way leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def store_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    name: str,
    location: str,
    mode: str = "overwrite",
    bucket_by: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in ``{location}/{name}``; name it ``database.name``.

    ``mode="overwrite"`` replaces an earlier run's table, so reruns end with the
    same contents; ``mode="error"`` refuses to replace an existing table.
    With ``bucket_by`` the table is hash-bucketed on that column into
    ``buckets`` files (default: the session's shuffle partition count), so
    joins between tables bucketed alike on their join key need no shuffle.
    Returns the stored table read back, which also cuts the lineage.
    """
    ensure_database(spark, database, location)
    exists = table_exists(spark, database, name)
    if mode == "error" and exists:
        raise RuntimeError(f"table {database}.{name} already exists")
    path = f"{location}/{name}/v-{uuid.uuid4().hex}"
    if bucket_by is None:
        df.write.parquet(path)
        return name_files(spark, database, name, path, df.schema)
    # Only the catalog knows a table's buckets, so a bucketed table is named as it is written.
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if exists:
        spark.sql(f"DROP TABLE `{database}`.`{name}`")
    out = df.repartition(n, bucket_by).write.bucketBy(n, bucket_by).sortBy(bucket_by)
    out.format("parquet").option("path", path).saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def name_files(spark: SparkSession, database: str, name: str, path: str, schema: StructType) -> DataFrame:
    """Make ``database.name`` the table of the Parquet files in ``path``.

    A table of the same columns is pointed at the new files in one step, so readers
    always find it, and no other name is ever taken.  Only a change of columns needs
    the old table dropped first.
    """
    full = f"`{database}`.`{name}`"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    if table_exists(spark, database, name):
        stored = spark.table(full).schema
        if [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in schema] and not _bucketed(spark, database, name):
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            spark.catalog.refreshTable(full)
            return spark.table(full)
        spark.sql(f"DROP TABLE {full}")
    spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet LOCATION '{path}'")
    return spark.table(full)


def _bucketed(spark: SparkSession, database: str, name: str) -> bool:
    return any(column.isBucket for column in spark.catalog.listColumns(f"`{database}`.`{name}`"))


def register_external(
    spark: SparkSession, database: str, location: str, name: str, path: str, schema=None
) -> None:
    """Register existing Parquet files as ``database.name`` without copying them.

    With a ``schema`` (a StructType) no schema inference runs.  Dropping such a
    table later removes only the catalog entry, never the files.
    """
    ensure_database(spark, database, location)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    cols = ""
    if schema is not None:
        cols = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema) + ") "
    spark.sql(f"CREATE TABLE `{database}`.`{name}` {cols}USING parquet LOCATION '{path}'")


def drop_tables(spark: SparkSession, database: str, names: list[str]) -> None:
    for n in names:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{n}`")


def table_exists(spark: SparkSession, database: str, name: str) -> bool:
    return spark.catalog.databaseExists(database) and spark.catalog.tableExists(
        f"`{database}`.`{name}`"
    )


def store_lanes(
    spark: SparkSession,
    df: DataFrame,
    lane: str,
    tables: dict[str, tuple[str, list[str]]],
    database: str,
    location: str,
    folder: str,
) -> None:
    """Write ``df`` once, partitioned by its ``lane`` column, and register one table per lane.

    ``tables`` maps table name -> (lane value, columns kept in that table).
    Every lane folder is created, empty or not, so each table always exists.
    """
    ensure_database(spark, database, location)
    root = f"{location}/{folder}/v-{uuid.uuid4().hex}"
    df.write.partitionBy(lane).parquet(root)
    fields = {f.name: f for f in df.schema}
    for name, (value, columns) in tables.items():
        path = f"{root}/{lane}={value}"
        hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hpath)
        name_files(spark, database, name, path, StructType([fields[c] for c in columns]))
