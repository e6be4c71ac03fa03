"""Streams end where a batch run over the whole table ends: exact round trips."""

import os
import tempfile

import pytest

from gasaudit import InvoiceAudit
from gasaudit.sources.own import dispatch_daily_rollup
from gasaudit.streaming import ingest


def _sorted(df):
    """Rows in a fixed order; sums compared to 6 decimals, since their addition order may differ."""
    rows = [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def test_dispatch_stream_equals_batch_rollup(spark, folder):
    state = tempfile.mkdtemp(prefix="run-")
    streamed = ingest.dispatch_stream_rollup(spark, folder, state)
    batch = dispatch_daily_rollup(spark.read.parquet(f"{folder}/dispatch.parquet"))
    assert _sorted(streamed) == _sorted(batch.select(*streamed.columns))
    again = ingest.dispatch_stream_rollup(spark, folder, state)
    assert _sorted(again) == _sorted(streamed)


def test_trade_stream_keeps_latest_versions(spark, folder):
    state = tempfile.mkdtemp(prefix="run-")
    streamed = ingest.hub_trade_stream_latest(spark, folder, state)
    trades = spark.read.parquet(f"{folder}/hub_trades.parquet")
    keys = ["location", "counterparty", "shippercode", "time"]
    latest = trades.groupBy(*keys).agg({"enqueued_time": "max"}).withColumnRenamed("max(enqueued_time)", "enqueued_time")
    got = [tuple(r) for r in streamed.select(*keys, "enqueued_time").collect()]
    assert sorted(got, key=str) == sorted((tuple(r) for r in latest.collect()), key=str)
    assert streamed.count() == streamed.select(*keys).distinct().count()


def test_invoice_stream_equals_batch_lines(spark, folder):
    state = tempfile.mkdtemp(prefix="run-")
    streamed = ingest.invoice_file_stream(spark, folder, state)
    batch = InvoiceAudit(spark, folder, materialize="none").lines
    assert _sorted(streamed) == _sorted(batch)


def test_restart_picks_up_new_files_without_double_counting(spark, folder):
    import pyarrow.parquet as pq

    source = tempfile.mkdtemp(prefix="run-")
    state = tempfile.mkdtemp(prefix="run-")
    table = pq.read_table(f"{folder}/dispatch.parquet").sort_by("loaded_at")
    half = table.num_rows // 2
    os.makedirs(f"{source}/dispatch.parquet")
    pq.write_table(table.slice(0, half), f"{source}/dispatch.parquet/part-0.parquet")
    first = ingest.dispatch_stream_rollup(spark, source, state)
    partial = dispatch_daily_rollup(spark.read.parquet(f"{source}/dispatch.parquet"))
    assert _sorted(first) == _sorted(partial.select(*first.columns))
    # The later half holds rows loaded months after their gas day; they still count.
    pq.write_table(table.slice(half), f"{source}/dispatch.parquet/part-1.parquet")
    second = ingest.dispatch_stream_rollup(spark, source, state)
    whole = dispatch_daily_rollup(spark.read.parquet(f"{folder}/dispatch.parquet"))
    assert _sorted(second) == _sorted(whole.select(*second.columns))


def test_compacted_streams_give_the_same_result(spark, folder):
    import pyarrow.parquet as pq

    source = tempfile.mkdtemp(prefix="run-")
    state = tempfile.mkdtemp(prefix="run-")
    for name in ("dispatch", "hub_trades"):
        table = pq.read_table(f"{folder}/{name}.parquet")
        os.makedirs(f"{source}/{name}.parquet")
        third = table.num_rows // 3
        for i in range(3):
            part = table.slice(i * third, third if i < 2 else table.num_rows - 2 * third)
            pq.write_table(part, f"{source}/{name}.parquet/part-{i}.parquet")
    rollup = ingest.dispatch_stream_rollup(spark, source, state, max_files=1, compact=True)
    batch = dispatch_daily_rollup(spark.read.parquet(f"{folder}/dispatch.parquet"))
    assert _sorted(rollup) == _sorted(batch.select(*rollup.columns))
    again = ingest.dispatch_stream_rollup(spark, source, state, max_files=1, compact=True)
    assert _sorted(again) == _sorted(rollup)
    assert any(n.startswith("upto=") for n in os.listdir(f"{state}/dispatch_rollup/snapshots"))
    latest = ingest.hub_trade_stream_latest(spark, source, state, max_files=1, compact=True)
    plain = ingest.latest_versions(spark.read.parquet(f"{folder}/hub_trades.parquet"))
    keys = ["location", "counterparty", "shippercode", "time", "enqueued_time"]
    assert _sorted(latest.select(*keys)) == _sorted(plain.select(*keys))


def test_second_compaction_builds_on_the_first(spark, folder):
    import pyarrow.parquet as pq

    source = tempfile.mkdtemp(prefix="run-")
    state = tempfile.mkdtemp(prefix="run-")
    table = pq.read_table(f"{folder}/dispatch.parquet")
    os.makedirs(f"{source}/dispatch.parquet")
    fifth = table.num_rows // 5
    parts = [table.slice(i * fifth, fifth if i < 4 else table.num_rows - 4 * fifth) for i in range(5)]
    for i in range(3):
        pq.write_table(parts[i], f"{source}/dispatch.parquet/part-{i}.parquet")
    ingest.dispatch_stream_rollup(spark, source, state, max_files=1, compact=True)
    for i in range(3, 5):
        pq.write_table(parts[i], f"{source}/dispatch.parquet/part-{i}.parquet")
    rollup = ingest.dispatch_stream_rollup(spark, source, state, max_files=1, compact=True)
    batch = dispatch_daily_rollup(spark.read.parquet(f"{folder}/dispatch.parquet"))
    assert _sorted(rollup) == _sorted(batch.select(*rollup.columns))
    snapshots = sorted(os.listdir(f"{state}/dispatch_rollup/snapshots"))
    assert [n for n in snapshots if n.startswith("upto=")] == ["upto=2", "upto=4"]
