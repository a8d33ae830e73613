"""The load-and-model chain: CSV exports -> staging tables -> stored star.

* :func:`declare_staging` creates the eleven empty typed staging tables.
* :func:`load_staging` loads every export by its table's policy and reports
  each table's outcome; a strict table with a bad row stores nothing.
* :func:`build_star` builds the six star tables from staging, stores them,
  and only then drops staging.  A rerun, or a restart after a stop at any
  point, ends with the same six tables: while all staging tables exist the
  star is rebuilt by overwriting; once dropping has begun the star is known
  to be complete and only the remaining drops are done.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError

from salesmart.plans import star
from salesmart.plans.storage import drop_tables, ensure_database, store_table, table_exists
from salesmart.schemas import TABLES
from salesmart.sources.csv_load import export_path, load_skip_bad, load_strict, validate, read_raw

STAR_TABLES = ("dim_employee", "dim_customer", "dim_track", "dim_invoice", "dim_date", "fact_sales")
REJECTS_SUFFIX = "_rejects"

LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def declare_staging(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the eleven typed staging tables (if absent) under ``location``."""
    ensure_database(spark, database, location)
    for spec in TABLES.values():
        cols = ", ".join(f"`{c.name}` {c.dtype.simpleString()}" for c in spec.columns)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{spec.name}` ({cols}) USING parquet "
            f"LOCATION '{location}/{spec.name}'"
        )
    return list(TABLES)


def _insert(df: DataFrame, database: str, name: str) -> None:
    df.write.insertInto(f"`{database}`.`{name}`", overwrite=True)


def _load_one(
    spark: SparkSession, export_root: str, database: str, location: str, name: str,
    null_token: str | None, keep_readable: bool = False,
) -> tuple:
    """Load one export by its table's policy; returns its outcome row.

    ``keep_readable`` replaces the policy: every row whose fields can be read
    into their types is stored, over-long texts and missing keys included.
    """
    spec = TABLES[name]
    path = export_path(export_root, spec)
    if keep_readable:
        checked = validate(read_raw(spark, path, spec), spec, null_token)
        unreadable = F.exists("reasons", lambda r: (r == "field_count") | r.startswith("bad_type:"))
        _insert(checked.where(~unreadable).select(*spec.column_names), database, spec.name)
        counts = checked.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(unreadable).alias("lost"),
            F.count_if(F.size("reasons") > 0).alias("bad"),
        ).first()
        status = "loaded" if not counts["bad"] else "loaded with findings"
        return (spec.name, counts["n"], counts["n"] - counts["lost"], counts["bad"], status)
    if spec.load_policy == "skip":
        res = load_skip_bad(spark, path, spec, null_token)
        _insert(res.accepted, database, spec.name)
        store_table(spark, res.rejected, database, spec.name + REJECTS_SUFFIX, location)
        loaded = spark.table(f"`{database}`.`{spec.name}`").count()
        rejected = spark.table(f"`{database}`.`{spec.name}{REJECTS_SUFFIX}`").count()
        return (spec.name, loaded + rejected, loaded, rejected, "loaded")
    try:
        _insert(load_strict(spark, path, spec, null_token), database, spec.name)
        loaded = spark.table(f"`{database}`.`{spec.name}`").count()
        return (spec.name, loaded, loaded, 0, "loaded")
    except (Py4JJavaError, PySparkException):
        empty = spark.createDataFrame([], spark.table(f"`{database}`.`{spec.name}`").schema)
        _insert(empty, database, spec.name)
        checked = validate(read_raw(spark, path, spec), spec, null_token)
        counts = checked.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.size("reasons") > 0).alias("bad")
        ).first()
        if not counts["bad"]:  # not the rows' fault: a lost executor, a full disk
            raise
        return (spec.name, counts["n"], 0, counts["bad"], "failed")


def load_staging(
    spark: SparkSession, export_root: str, database: str, location: str,
    null_token: str | None = "NULL", parallel: int = 3, keep_readable: bool = False,
) -> DataFrame:
    """Load all eleven exports into the declared staging tables; one outcome row each.

    Strict tables fail as a whole on any bad row (their table is left empty);
    skip-bad tables store their good rows and keep the rejected rows with
    reasons in ``{table}_rejects``.  Repeated keys and dangling references
    load unchecked.  The loads are independent, so up to ``parallel`` of them
    run at once.  With ``keep_readable`` every table keeps all rows that can be
    read, and its outcome counts those with any finding as rejected.
    """
    declare_staging(spark, database, location)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [
            pool.submit(_load_one, spark, export_root, database, location, name, null_token, keep_readable)
            for name in TABLES
        ]
        outcomes = [f.result() for f in futures]
    return spark.createDataFrame(outcomes, LOAD_REPORT_SCHEMA)


def star_frames(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six star DataFrames built from staging tables (each reads staging only)."""
    m = star.StarModel(tables)
    return {
        "dim_employee": m.dim_employee,
        "dim_customer": m.dim_customer,
        "dim_track": m.dim_track,
        "dim_invoice": m.dim_invoice,
        "dim_date": m.dim_date,
        "fact_sales": m.fact_sales,
    }


def store_all(
    spark: SparkSession, frames: dict[str, DataFrame], database: str, location: str,
    parallel: int = 3, buckets: dict[str, str] | None = None, bucket_count: int | None = None,
) -> None:
    """Store several independent tables, submitting up to ``parallel`` jobs at once.

    The builds share no intermediate results, so running them side by side
    keeps the cluster busy when one build alone cannot fill it.  ``buckets``
    maps a table name to the column it is bucketed on, into ``bucket_count`` files.
    """
    buckets = buckets or {}
    ensure_database(spark, database, location)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [
            pool.submit(
                store_table, spark, df, database, name, location, "overwrite",
                buckets.get(name), bucket_count,
            )
            for name, df in frames.items()
        ]
        for f in futures:
            f.result()


def build_star(
    spark: SparkSession, staging_db: str, star_db: str, star_location: str, parallel: int = 3
) -> DataFrame:
    """Build and store the six star tables from staging, then drop staging.

    Returns one row per stored table: (table_name, row_count).
    """
    staged = [n for n in TABLES if table_exists(spark, staging_db, n)]
    if len(staged) == len(TABLES):
        tables = {n: spark.table(f"`{staging_db}`.`{n}`") for n in TABLES}
        store_all(spark, star_frames(tables), star_db, star_location, parallel)
    elif not all(table_exists(spark, star_db, n) for n in STAR_TABLES):
        raise RuntimeError(
            f"staging in {staging_db} is incomplete and the star in {star_db} is not built"
        )
    drop_tables(spark, staging_db, list(TABLES))
    rows = [(n, spark.table(f"`{star_db}`.`{n}`").count()) for n in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
