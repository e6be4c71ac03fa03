"""Streaming ingestion: invoice files, hourly dispatch and hub trade versions.

Each stream reads new Parquet files of its source with Structured
Streaming and handles every micro-batch in ``foreachBatch``. A batch writes
its output under ``batch_id=<n>`` with overwrite, so a batch replayed after
a stop replaces its own earlier attempt instead of adding to it; together
with the query checkpoint this gives each input row exactly one effect.

Aggregating streams keep no state store. Each batch writes a partial
aggregate of its own rows; the current result folds the partials with the
same aggregate. Rows late by any amount are simply part of a later batch,
and the fold gives the same answer as a batch run over the whole table.
Called with ``compact=True``, a stream also writes the fold of everything so
far as a snapshot ``upto=<last batch>``; reads then take the newest snapshot
plus only the later batches. A snapshot counts only once a marker, written
after all of its files, names it, so a stop during compaction leaves the last
complete snapshot in use. Nothing is deleted.

A file is read once, by its path. New rows must come in new files: a file that
is rewritten under its old name is not read again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasaudit.sources import invoices
from gasaudit.sources.own import DISPATCH_KEYS
from gasaudit.sources.tables import TABLE_COLUMNS

BATCH = "batch_id"


def _source(spark: SparkSession, tables_dir: str, name: str, max_files: int | None) -> DataFrame:
    """Stream over the Parquet files of one input table (a file or a folder of files)."""
    schema = spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*TABLE_COLUMNS[name]).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{tables_dir}/{name}.parquet*")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Everything the batches wrote so far; empty when no batch has run yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def invoice_file_stream(spark: SparkSession, tables_dir: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Parse invoice files as they arrive; returns the current line table.

    Readable documents add their lines, unreadable ones their reject row.
    """
    lines_path = f"{state_dir}/invoice_lines"
    rejects_path = f"{state_dir}/invoice_file_rejects"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = invoices.parse_documents(batch).persist()
        _write_batch(invoices.invoice_lines(parsed), lines_path, batch_id)
        _write_batch(invoices.invoice_file_rejects(parsed), rejects_path, batch_id)
        parsed.unpersist()

    _run(_source(spark, tables_dir, "invoice_files", max_files), handle, f"{state_dir}/_checkpoint/invoice_files")
    probe = invoices.invoice_lines(invoices.parse_documents(spark.read.parquet(f"{tables_dir}/invoice_files.parquet").limit(0)))
    return _read_batches(spark, lines_path, probe.schema).select(*invoices.LINE_COLUMNS)


def _latest_snapshot(spark: SparkSession, state: str) -> int:
    """Batch id up to which the newest committed snapshot folds, or -1 when there is none."""
    try:
        row = spark.read.schema("upto long").parquet(f"{state}/complete_snapshots").agg(F.max("upto")).first()
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return -1
    return -1 if row is None or row[0] is None else int(row[0])


def _folded(spark: SparkSession, state: str, schema, fold, compact: bool) -> DataFrame:
    """Current result: newest snapshot plus later partials, folded; ``compact`` writes it as a snapshot first."""
    partials, snapshots = f"{state}/partials", f"{state}/snapshots"
    upto = _latest_snapshot(spark, state)
    later = _read_batches(spark, partials, schema).filter(F.col(BATCH) > upto)
    current = later.drop(BATCH)
    if upto >= 0:
        current = spark.read.parquet(f"{snapshots}/upto={upto}").select(*current.columns).unionByName(current)
    result = fold(current)
    last = later.agg(F.max(BATCH)).first()[0] if compact else None
    if last is None:
        return result
    result.write.mode("overwrite").parquet(f"{snapshots}/upto={last}")
    spark.range(1).select(F.lit(last).cast("long").alias("upto")).write.mode("append").parquet(f"{state}/complete_snapshots")
    return fold(spark.read.parquet(f"{snapshots}/upto={last}").select(*current.columns))


def dispatch_partials(batch: DataFrame) -> DataFrame:
    """Partial daily rollup of one batch; a sum is null when all its hourly values are."""
    return batch.groupBy(*DISPATCH_KEYS).agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.sum(c).alias(c) for c in ("nomination", "preliminary_allocation", "final_allocation")],
    )


def fold_dispatch(partials: DataFrame) -> DataFrame:
    """Fold partial rollups: counts add up, sums add up and stay null only when all are null."""
    return partials.groupBy(*DISPATCH_KEYS).agg(
        F.sum("hours").cast("bigint").alias("hours"),
        *[F.sum(c).alias(c) for c in ("nomination", "preliminary_allocation", "final_allocation")],
    )


def dispatch_stream_rollup(
    spark: SparkSession, tables_dir: str, state_dir: str, max_files: int | None = None, compact: bool = False
) -> DataFrame:
    """Keep the daily dispatch rollup current as hourly rows arrive, late rows included."""
    state = f"{state_dir}/dispatch_rollup"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(dispatch_partials(batch), f"{state}/partials", batch_id)

    source = _source(spark, tables_dir, "dispatch", max_files)
    _run(source, handle, f"{state_dir}/_checkpoint/dispatch")
    schema = dispatch_partials(spark.read.parquet(f"{tables_dir}/dispatch.parquet").limit(0)).schema
    return _folded(spark, state, schema, fold_dispatch, compact)


TRADE_KEYS = ("location", "counterparty", "shippercode", "time")


def latest_versions(df: DataFrame) -> DataFrame:
    """Latest enqueued version per trade hour key; a grouped ``max_by`` combined map-side."""
    latest = df.groupBy(*TRADE_KEYS).agg(
        F.max_by(F.struct("enqueued_time", "unit", "quantity"), "enqueued_time").alias("v")
    )
    return latest.select(
        *TRADE_KEYS,
        F.col("v.enqueued_time").alias("enqueued_time"),
        F.col("v.unit").alias("unit"),
        F.col("v.quantity").alias("quantity"),
    )


def hub_trade_stream_latest(
    spark: SparkSession, tables_dir: str, state_dir: str, max_files: int | None = None, compact: bool = False
) -> DataFrame:
    """Maintain the latest version of every hub trade hour as versions arrive.

    A version that arrives after a later one cannot replace it: the fold
    keeps the greatest enqueue time, whatever the arrival order.
    """
    state = f"{state_dir}/trade_latest"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(latest_versions(batch), f"{state}/partials", batch_id)

    source = _source(spark, tables_dir, "hub_trades", max_files)
    _run(source, handle, f"{state_dir}/_checkpoint/hub_trades")
    schema = latest_versions(spark.read.parquet(f"{tables_dir}/hub_trades.parquet").limit(0)).schema

    def fold(df: DataFrame) -> DataFrame:
        return latest_versions(df.select(*TABLE_COLUMNS["hub_trades"]))

    return _folded(spark, state, schema, fold, compact)
