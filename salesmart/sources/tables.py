"""Read the store's exported tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import TABLES
from salesmart.session import spread_shuffles


def table_bytes(spark: SparkSession, root: str, name: str) -> int:
    """The size of a source table's files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``{root}/{name}.parquet`` in its declared schema.

    The declared schema is handed to the reader, so no schema inference runs
    on the driver; column pruning and filters still reach the Parquet scan.
    Shuffles are spread according to the table's size.
    """
    spec = TABLES[name]
    spread_shuffles(spark, table_bytes(spark, root, name))
    return spark.read.schema(spec.schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Read several source tables; by default all eleven."""
    names = list(TABLES) if names is None else list(names)
    return {n: read_table(spark, root, n) for n in names}


class TableReader(dict):
    """A mapping of table name -> DataFrame that reads each table on first use."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__()
        self._spark = spark
        self._root = root

    def __missing__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        df = read_table(self._spark, self._root, name)
        self[name] = df
        return df
