"""Structured Streaming jobs over file notifications and archive objects.

Every stream reads a folder of Parquet files with ``maxFilesPerTrigger``, keeps
its progress in a checkpoint folder, and writes through ``foreachBatch`` into
tables merged by key: a replayed micro-batch (after a failure or a restart)
finds its rows already present and adds nothing, so results are exactly
once. Where duplicates are expected close together, a watermark on the
ingestion time bounds the streaming state; the keyed merge catches any
later repeat, so no notification is dropped for being late.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from spoolkeeper.functions import names, paths
from spoolkeeper.operators.archive_reports import object_histogram_datatype, size_histogram
from spoolkeeper.operators.feeds import FEED_KEY, attach_feed
from spoolkeeper.plans.ingest import RunPaths, archive_arrivals

FILE_KEY = ["node", "path"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema  # forces the listing
        return df
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def merge_new(batch: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Append rows of ``batch`` whose key is not yet in ``table``; returns them."""
    spark = batch.sparkSession
    new = batch.dropDuplicates(key)
    existing = _read_or_none(spark, table)
    if existing is not None:
        new = new.join(existing.select(*key), key, "left_anti")
    run = f"{table}/batch={uuid.uuid4().hex}"
    new.write.mode("overwrite").parquet(run)
    return spark.read.parquet(run)


def read_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    df = _read_or_none(spark, table)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.drop("batch")


def stream_source(spark: SparkSession, folder: str, schema, files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def run_available(spark: SparkSession, stream_writer) -> None:
    """Process everything available now, then stop.

    Micro-batches without data are off meanwhile: a stream with timers would
    run them for ever. Timers then fire with the next data."""
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        q = stream_writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(setting, before)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def archive_stream(events: DataFrame, spool_files: DataFrame, live_feeds: DataFrame, run: RunPaths, checkpoint: str) -> None:
    """Archive announced files as they arrive, one open bundle per KEY.

    The newest ``event_ts`` of a micro-batch is its clock. A row without a path
    only moves the clock, so that bundles get sealed while no files arrive."""

    def each(batch: DataFrame, step: int) -> None:
        now = batch.agg(F.max("event_ts")).first()[0]
        archive_arrivals(batch.filter("path is not null"), spool_files, live_feeds, run, step, F.lit(now).cast("timestamp"))

    run_available(events.sparkSession, events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))


# ---- notifications joined to the listing -------------------------------------


def stream_spool(events: DataFrame, spool_files: DataFrame, sink: str, checkpoint: str) -> None:
    """Notifications with their file details, one row per event_id in ``sink``."""
    listing = spool_files.select("node", "path", "length", "modification_ts", "is_regular").dropDuplicates(FILE_KEY)
    enriched = events.select("event_id", "node", "path", "event_ts", "op", "missed").join(listing, FILE_KEY, "left")

    def each(batch: DataFrame, _epoch: int) -> None:
        merge_new(batch, sink, ["event_id"])

    run_available(enriched.sparkSession, enriched.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))


def stream_dedupe(events: DataFrame, committed: DataFrame, feeds: DataFrame, sink: str, checkpoint: str) -> None:
    """Files announced at least once and not committed, one row per (node, path)."""
    ann = (
        events.select("node", "path")
        .withColumn("ingested_at", F.current_timestamp())
        .withWatermark("ingested_at", "10 minutes")
        .dropDuplicatesWithinWatermark(FILE_KEY)
    )

    def each(batch: DataFrame, _epoch: int) -> None:
        files = batch.select(*FILE_KEY).distinct()
        with_feed = attach_feed(files.withColumn("clean_path", paths.clean_path(F.col("path"))), feeds)
        pending = with_feed.join(committed, FEED_KEY + ["path"], "left_anti").select(*FILE_KEY)
        merge_new(pending, sink, FILE_KEY)

    run_available(ann.sparkSession, ann.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))


def stream_reject_counts(events: DataFrame, routed: DataFrame, seen: str, checkpoint: str) -> None:
    """Status and reason of every distinct announced file, in ``seen``; the running counts are read from there.

    One write per micro-batch holds all of its effect, so a replay neither loses nor repeats a file."""

    def each(batch: DataFrame, _epoch: int) -> None:
        files = batch.select(*FILE_KEY).distinct()
        j = files.join(routed.select(*FILE_KEY, "status", "reason"), FILE_KEY, "left")
        j = j.select(
            *FILE_KEY,
            F.coalesce("status", F.lit("ignored")).alias("status"),
            F.when(F.col("status").isNull(), F.lit("missing")).otherwise(F.col("reason")).alias("reason"),
        )
        merge_new(j, seen, FILE_KEY)

    run_available(events.sparkSession, events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))


def reject_counts_result(spark: SparkSession, seen: str) -> DataFrame:
    files = read_table(spark, seen, "node string, path string, status string, reason string")
    return files.groupBy("node", "status", "reason").agg(F.count("*").alias("n_files"))


# ---- archive objects ---------------------------------------------------------------


def stream_size_histogram(objects: DataFrame, seen: str, checkpoint: str) -> None:
    """Sizes of archived objects, one row per object in ``seen``; the histogram is read from there."""

    def each(batch: DataFrame, _epoch: int) -> None:
        merge_new(batch.select("bucket", "name", "size"), seen, ["bucket", "name"])

    run_available(objects.sparkSession, objects.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))


def size_histogram_result(spark: SparkSession, seen: str) -> DataFrame:
    sized = read_table(spark, seen, "bucket string, name string, size long")
    sized = sized.withColumn("datatype", object_histogram_datatype(F.col("name")))
    return size_histogram(sized.filter(F.col("datatype").isNotNull()))


# ---- stateful bundling across micro-batches ------------------------------------------

BUNDLE_STATE = "open_us long, size long, bundle_ts_us long, seq int, seal_at_ms long"
BUNDLE_EVENTS = (
    "node string, experiment string, datatype string, date date, path string, "
    "bundle_seq int, bundle_ts_us long, event string"
)


def _bundle_state_fn(key, pdfs, state):
    """One open bundle per KEY; files join it or seal it by age or size.

    Emits an ``add`` row per file and a ``seal_age`` / ``seal_size`` row for the
    bundle it closes, exactly once, because the sealed bundle leaves the state
    in the same update. A timer seals a bundle that has been open for its age
    when no further file arrives."""
    node, experiment, datatype, date = key
    seal_at = None
    if state.exists:
        open_us, size, bts, seq, seal_at = state.get
        is_open = open_us is not None
    else:
        open_us = size = bts = None
        seq = 0
        is_open = False
    rows = []
    if state.hasTimedOut:
        if is_open:
            rows.append((node, experiment, datatype, date, None, seq, bts, "seal_age"))
        state.update((None, None, bts, seq, None))
    else:
        now_ms = state.getCurrentProcessingTimeMs()
        pdf = pd.concat(list(pdfs)).sort_values(["ts_us", "path"], kind="mergesort")
        for t, p, ln, ls, acc, smax, age in zip(
            pdf["ts_us"], pdf["path"], pdf["length"], pdf["line_size"], pdf["accepted"], pdf["size_max"], pdf["age_us"]
        ):
            t = int(t)
            if is_open and t >= open_us + int(age):
                rows.append((node, experiment, datatype, date, None, seq, bts, "seal_age"))
                is_open = False
            if is_open and size + int(ln) > int(smax):
                rows.append((node, experiment, datatype, date, None, seq, bts, "seal_size"))
                is_open = False
            if not is_open:
                seq += 1
                open_us = t
                size = 0
                bts = t if bts is None else max(t, bts + 1)
                is_open = True
                seal_at = now_ms + int(age) // 1000
            if acc:
                size += int(ls) if ls is not None and not pd.isna(ls) else 0
            rows.append((node, experiment, datatype, date, p, seq, bts, "add"))
        state.update((open_us, size, bts, seq, seal_at))
        state.setTimeoutDuration(max(1, seal_at - now_ms))
    yield pd.DataFrame(rows, columns=[c.split()[0] for c in BUNDLE_EVENTS.split(", ")])


def stream_bundles(files: DataFrame, sink: str, checkpoint: str) -> None:
    """Assign streamed files to bundles, keeping one open bundle per KEY in state.

    ``files`` is a stream of assignable files (KEY, path, modification_ts,
    length, line_size, status, size_max, age_max_s)."""
    rows = files.select(
        "node", "experiment", "datatype", "date", "path",
        F.unix_micros("modification_ts").alias("ts_us"), "length", "line_size",
        (F.col("status") == "accepted").alias("accepted"), "size_max",
        (F.col("age_max_s") * 1_000_000).alias("age_us"),
    )
    out = rows.groupBy("node", "experiment", "datatype", "date").applyInPandasWithState(
        _bundle_state_fn, BUNDLE_EVENTS, BUNDLE_STATE, "append", GroupStateTimeout.ProcessingTimeTimeout
    )
    out = out.withColumn("bundle_ts", F.timestamp_micros("bundle_ts_us")).withColumn(
        "bundle_id", F.concat(names.date_dirs(F.col("date")), F.lit("/"), names.bundle_ts_text(F.col("bundle_ts")))
    ).drop("bundle_ts_us")

    def each(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")

    run_available(out.sparkSession, out.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))
