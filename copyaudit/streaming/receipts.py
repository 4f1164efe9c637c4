"""Structured Streaming jobs over receipt lines.

The serving-store export (or the warehouse table) is read as a file
stream. Progress lives in a checkpoint folder, and every sink write is
idempotent for a batch id, so a restarted query resumes where it stopped
without losing or double counting rows:

* :func:`dedup_source_stream` appends only first copies of warehouse rows
  (streaming deduplication state, file sink with exactly-once commits).
* :func:`late_write_counts` keeps per-store, per-day write counts in an
  unbounded-lateness aggregation and upserts changed rows.
* :func:`stream_key_diff` and :func:`stream_store_day_summary` stage each
  batch of serving-store rows by sale day and batch id (a retry overwrites
  only that batch's partitions) and recompute only the days the batch
  touched -- reading only those days' staged partitions -- against the
  warehouse table, replacing those days' partitions of the result.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copyaudit.functions.types import leaves_as_text
from copyaudit.plans.receipts import KEYS, source_table
from copyaudit.plans.span import DAY, span_comparison, store_day_counts
from copyaudit.sources.sinks import merge_by_key, read_report, replace_partitions, write_report
from copyaudit.sources.storage import job_folder
from copyaudit.sources.tables import table_path


FILES_AT_ONCE = 1000


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = FILES_AT_ONCE) -> DataFrame:
    """A folder of Parquet files (or one named file in its folder) read as a stream, a bounded
    number of files per batch."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything that has arrived, then stop; ``checkpoint`` holds the progress."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk, so that it may outgrow memory."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(provider, before)


def row_digest(schema: T.StructType) -> Column:
    """A SHA-256 that differs wherever two rows differ, also in microseconds and between NULL and text."""
    row = F.struct(*[leaves_as_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema])
    return F.sha2(F.to_json(row, {"ignoreNullFields": "false"}), 256)


def dedup_source_stream(spark: SparkSession, source_path: str, out: str, checkpoint: str,
                        max_files_per_trigger: int = FILES_AT_ONCE) -> DataFrame:
    """Stream warehouse rows to ``out`` with exact repeats dropped, however late the copy comes.

    What must be remembered of each row is a SHA-256 of it, in a state store on disk.
    """
    schema = spark.read.parquet(source_path).schema
    stream = file_stream(spark, source_path, schema, max_files_per_trigger).withColumn("__row", row_digest(schema)) \
        .dropDuplicates(["__row"]).drop("__row")
    with state_on_disk(spark):
        run_available(stream.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.schema(schema).parquet(out)


def late_write_counts(spark: SparkSession, target_path: str, out: str, checkpoint: str,
                      late_after_days: int = 2) -> DataFrame:
    """Per store and sale day: writes, writes at or after ``sale_day + late_after_days`` and the last write."""
    schema = spark.read.parquet(target_path).schema
    stream = file_stream(spark, target_path, schema)
    late = F.col("load_ts") >= F.date_add("sale_day", late_after_days).cast("timestamp_ntz")
    agg = stream.groupBy(F.col("store_id").alias("storeid"), "sale_day").agg(
        F.count(F.lit(1)).alias("writes"), F.count_if(late).alias("late_writes"),
        F.max("load_ts").alias("max_load_ts"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch.sparkSession, out, batch, ["sale_day", "storeid"], ["sale_day"])
    run_available(agg.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return spark.read.parquet(out).select("storeid", F.col("sale_day").cast("date").alias("sale_day"),
                                          "writes", "late_writes", "max_load_ts")


def _staged_day_recompute(spark: SparkSession, folder: str, target_path: str, work: str, checkpoint: str,
                          recompute: Callable[[SparkSession, DataFrame, list], DataFrame],
                          max_files_per_trigger: int = FILES_AT_ONCE) -> DataFrame:
    """Stage each batch of serving-store rows and rebuild the result days the batch touched.

    A day is replaced as a whole, also when nothing is left to report for it.
    Warehouse days without any streamed row are compared with an empty side.
    """
    schema = spark.read.parquet(target_path).schema
    stream = file_stream(spark, target_path, schema, max_files_per_trigger)
    staged, result = f"{work}/staged", f"{work}/result"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tagged = batch.withColumn("batch_id", F.lit(batch_id))
        write_report(tagged, staged, partition_by=["sale_day", "batch_id"])
        every = session.read.schema(tagged.schema).parquet(staged)
        days = [r.sale_day for r in every.where(F.col("batch_id") == batch_id).select("sale_day").distinct().collect()]
        if days:
            rows = every.where(F.col("sale_day").isin(days)).drop("batch_id")
            replace_partitions(recompute(session, rows, days), result, DAY, days)
    run_available(stream.writeStream.foreachBatch(on_batch), checkpoint)
    nothing = spark.createDataFrame([], schema)
    arrived = read_report(spark, staged, schema)
    have = set() if arrived is None else {r.sale_day for r in arrived.select("sale_day").distinct().collect()}
    others = {r[0] for r in source_table(spark, folder).select(F.to_date("dt")).distinct().collect()} - have
    untouched = recompute(spark, nothing, sorted(others))
    if others:
        replace_partitions(untouched, result, DAY, others)
    return spark.read.schema(untouched.schema).parquet(result) if have or others else untouched


def stream_key_diff(spark: SparkSession, folder: str, work: str, target_path: str | None = None,
                    max_files_per_trigger: int = FILES_AT_ONCE) -> DataFrame:
    """Missing and extra receipt keys per day, kept current as serving-store rows stream in."""
    def recompute(session: SparkSession, staged: DataFrame, days: list) -> DataFrame:
        census = span_comparison(session, folder, days, target=staged.distinct()).census()
        one_sided = census.where((F.col("source_n") == 0) | (F.col("target_n") == 0))
        kind = F.when(F.col("target_n") == 0, F.lit("missing")).otherwise(F.lit("extra"))
        return one_sided.select(kind.alias("kind"), *KEYS, DAY)
    out = _staged_day_recompute(spark, folder, target_path or table_path(folder, "tgt_receipt_lines"),
                                os.path.join(work, "state"), os.path.join(work, "checkpoint"), recompute,
                                max_files_per_trigger)
    return out.select(F.col(DAY).cast("date").alias(DAY), "kind", "storeid", "saledt", "receipt_no", "line_no")


def stream_store_day_summary(spark: SparkSession, folder: str, work: str, target_path: str | None = None,
                             max_files_per_trigger: int = FILES_AT_ONCE) -> DataFrame:
    """Per day and store reconciliation counts, kept current as serving-store rows stream in."""
    def recompute(session: SparkSession, staged: DataFrame, days: list) -> DataFrame:
        return store_day_counts(span_comparison(session, folder, days, target=staged))
    out = _staged_day_recompute(spark, folder, target_path or table_path(folder, "tgt_receipt_lines"),
                                os.path.join(work, "state"), os.path.join(work, "checkpoint"), recompute,
                                max_files_per_trigger)
    return out.select(F.col(DAY).cast("date").alias(DAY), "storeid", "source_rows", "target_rows", "missing_keys",
                      "extra_keys", "changed_pairs")


def streaming_source_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse receipt lines streamed once each, double-loaded copies removed."""
    work = job_folder(spark, "stream_source_dedup", folder)
    return dedup_source_stream(spark, table_path(folder, "src_receipt_lines"), os.path.join(work, "out"),
                               os.path.join(work, "checkpoint"))


def streaming_late_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Serving-store writes and late writes per store and sale day, from the write stream."""
    work = job_folder(spark, "stream_late_writes", folder)
    return late_write_counts(spark, table_path(folder, "tgt_receipt_lines"), os.path.join(work, "out"),
                             os.path.join(work, "checkpoint"))


def streaming_receipt_key_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and extra receipt keys per day, maintained from the serving-store stream."""
    return stream_key_diff(spark, folder, job_folder(spark, "stream_key_diff", folder))


def streaming_store_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-store, per-day reconciliation counts maintained from the serving-store stream."""
    return stream_store_day_summary(spark, folder, job_folder(spark, "stream_store_day", folder))

