"""Scans and writes of network tables.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reads always apply the declared schema, so a file with
wider or drifting physical types is cast on read instead of inferred, and
column selection reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, data_dir: str, table: str, columns: Iterable[str] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Typed scan of one table: every stored row, all columns or the chosen ones.

    Physical columns are read as stored and cast to the declared type, so
    decimal scale and integer width are those of the schema.
    """
    schema = SCHEMAS[table]
    df = spark.read.format(fmt).load(table_path(data_dir, table))
    wanted = list(columns) if columns is not None else [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    present = set(df.columns)
    cols = []
    for name in wanted:
        if name in present:
            cols.append(F.col(name).cast(types[name]).alias(name) if name in types else F.col(name))
        else:
            cols.append(F.lit(None).cast(types[name]).alias(name))
    return df.select(*cols)


class NetworkTables:
    """Lazy, typed access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SCHEMAS:
            raise AttributeError(table)
        return load_table(self.spark, self.data_dir, table)

    def table(self, table: str, columns: Iterable[str] | None = None) -> DataFrame:
        return load_table(self.spark, self.data_dir, table, columns)


def load_tables(spark: SparkSession, data_dir: str) -> NetworkTables:
    return NetworkTables(spark, data_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of new files, with its declared schema.

    When ``<table>.parquet`` is a folder (a landing zone), every new file in
    it is picked up; otherwise the data folder is watched for files named
    ``<table>*.parquet``, so a feed that drops numbered files next to the
    other tables is read batch by batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = table_path(data_dir, table)
    if _is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(data_dir)


def write_table(rows: DataFrame, path: str, mode: str = "errorifexists", partition_by: Iterable[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Persist rows and return them read back from storage.

    Reading back verifies the write and cuts the lineage of what follows.
    """
    writer = rows.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return rows.sparkSession.read.format(fmt).load(path)
