"""Jobs with default arguments find in a new session what an earlier one wrote."""

import json
import os
import subprocess
import sys
import tempfile

from .compare import data_dir

SESSION = """
import json, sys
from pyspark.sql import SparkSession
from transit_analytics.plans import maintenance
from transit_analytics.sources.storage import stable_dir
from transit_analytics.streaming import buses, searches
warehouse, checkpoints, folder = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.warehouse.dir", warehouse).config("spark.checkpoint.dir", checkpoints).getOrCreate())
result = {"issued": maintenance.issue_passes(spark, folder).count(), "routes": maintenance.insert_ignore_routes(spark, folder).count(),
          "state": buses.bus_state_stream(spark, folder).count(), "searches": searches.recent_searches_stream(spark, folder).count()}
stored = lambda job, table: spark.read.parquet(f"{stable_dir(spark, job, folder)}/{table}")
result["register"] = stored("issue_passes", "epasses").count()
result["versions"] = stored("bus_state_stream", "state").select("batch_id").distinct().count()
print("RESULT", json.dumps(result))
"""


def test_a_second_session_adds_no_row_and_resumes_its_streams():
    work = tempfile.mkdtemp(prefix="transit-restart-test-")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    runs = []
    for _ in range(2):
        done = subprocess.run([sys.executable, "-c", SESSION, f"{work}/warehouse", f"{work}/checkpoints", data_dir("sf0.001")],
                              env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, check=True)
        runs.append(json.loads(done.stdout.rpartition("RESULT")[2]))
    assert runs[0] == runs[1]
    assert runs[0]["register"] == runs[0]["issued"] > 0
    assert runs[0]["versions"] == 1
