"""Locations of job outputs and small file-system checks."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYOUT = "v4"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stable_dir(spark: SparkSession, job: str, source: str) -> str:
    """A job's folder for one source, the same in every session, under ``spark.sql.warehouse.dir``.

    Jobs that must not repeat work on a rerun (landing a feed, appending to a
    register) keep their outputs and stream checkpoints here, so a new session
    finds what an earlier one wrote.  ``LAYOUT`` is part of the path: outputs of
    another layout are left alone and built anew.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/transit-jobs/{LAYOUT}/{job}/{tag}"


def folder_values(spark: SparkSession, path: str, name: str) -> list[str]:
    """Values of the complete ``name=value`` folders under ``path``, in order."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(p.getName().split("=", 1)[1] for p in found
                  if p.getName().startswith(f"{name}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def next_run(spark: SparkSession, path: str) -> int:
    """The number for the next ``run=N`` folder under ``path``."""
    return max(map(int, folder_values(spark, path, "run")), default=0) + 1


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).format(fmt).load(path)
    return spark.createDataFrame([], schema)
