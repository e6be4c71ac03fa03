"""Saved results outlive a session, and every check writes its tables."""

import os
import subprocess
import sys
import tempfile

from gasaudit import jobs
from gasaudit.plans.sink import CHECK_TABLES, read_result, replace_months, results_root
from gasaudit.plans.storage import durable_root
from gasaudit.streaming import ingest

SESSION = """
import sys
from pyspark.sql import SparkSession
from gasaudit.plans.sink import read_result, replace_months, results_root
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
path = results_root(spark, "tables") + "/notes"
rows = spark.createDataFrame([(sys.argv[2], sys.argv[3])], "note string, check_month string")
replace_months(spark, rows, path, {sys.argv[3]})
print("ROWS", sorted(tuple(r) for r in read_result(spark, path).select("note", "check_month").collect()))
"""


def test_a_second_session_replaces_only_its_months():
    folder = tempfile.mkdtemp(prefix="run-")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": root}
    for note, month in (("a", "2024-01"), ("b", "2024-02"), ("c", "2024-01")):
        out = subprocess.run([sys.executable, "-c", SESSION, folder, note, month], env=env, capture_output=True, text=True)
    assert "ROWS [('b', '2024-02'), ('c', '2024-01')]" in out.stdout, out.stderr[-2000:]


def test_check_without_rows_leaves_a_readable_table(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/flags"
    replace_months(spark, spark.createDataFrame([], "note string, check_month string"), path, set())
    assert read_result(spark, path).count() == 0


def test_each_check_saves_its_tables_with_the_run_time(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = {
        "energy_in_cash": jobs.energy_in_cash_check(spark, folder),
        "trading_fee": jobs.trading_fee_check(spark, folder),
    }
    for check, returned in rows.items():
        for name in CHECK_TABLES[check]:
            saved = read_result(spark, f"{results_root(spark, folder)}/{name}")
            assert "run_timestamp" in saved.columns, name
        assert returned.count() == read_result(spark, f"{results_root(spark, folder)}/{next(iter(CHECK_TABLES[check]))}").count()


def test_unfinished_snapshot_is_ignored(spark, data_dir):
    source, state = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="run-")
    first = ingest.dispatch_stream_rollup(spark, source, state)
    whole = first.count()
    first.limit(1).write.parquet(f"{state}/dispatch_rollup/snapshots/upto=0")  # as if stopped half-way
    assert ingest.dispatch_stream_rollup(spark, source, state).count() == whole
    assert durable_root(spark)
