"""Typed scans keep every stored row and declared types; writes read back identically."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from transit_analytics.schemas import SCHEMAS
from transit_analytics.sources import load_table, write_table

from .compare import data_dir, rows_of_spark


def test_scan_keeps_rows_and_declared_types(spark):
    folder = data_dir("odd")
    df = load_table(spark, folder, "routes", ["route_no", "bus_type", "capacity", "distance_km"])
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "string", "int", "decimal(9,3)"]
    assert df.count() == pq.read_metadata(os.path.join(folder, "routes.parquet")).num_rows


def test_wider_physical_types_are_cast_and_missing_columns_are_null(spark):
    folder = tempfile.mkdtemp(prefix="transit-source-test-")
    # Made-up rows for the test: capacity stored as 64-bit, no fleet_size column.
    pq.write_table(pa.table({"id": ["a"], "route_no": ["1K"], "capacity": pa.array([52], pa.int64())}),
                   os.path.join(folder, "routes.parquet"))
    df = load_table(spark, folder, "routes")
    assert df.schema == SCHEMAS["routes"]
    row = df.collect()[0]
    assert (row.route_no, row.capacity, row.fleet_size) == ("1K", 52, None)


def test_write_then_read_is_the_same_table(spark):
    src = load_table(spark, data_dir("odd"), "buses")
    out = os.path.join(tempfile.mkdtemp(prefix="transit-write-test-"), "buses")
    back = write_table(src, out)
    assert rows_of_spark(back) == rows_of_spark(src)
    assert back.schema == src.schema
