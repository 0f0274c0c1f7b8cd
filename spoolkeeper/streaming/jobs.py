"""Streaming jobs over the fleet tables.

Each job lands its input table into a folder in two waves (the second wave
arrives after the stream has stopped), runs the stream until the first wave
is consumed, restarts it from its checkpoint for the second wave, and returns
the final content of its sink. The result is the same as a single
uninterrupted run, which is the point: progress and state survive restarts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolkeeper.operators import bundles as B
from spoolkeeper.operators import ledger as L
from spoolkeeper.operators.validate import FILE_KEY, route_files
from spoolkeeper.plans import ingest as I
from spoolkeeper.session import ensure_settings, new_run_dir
from spoolkeeper.sources.tables import Tables
from spoolkeeper.streaming import streams as ST

FILES_PER_WAVE = 4


def land_wave(df: DataFrame, folder: str, wave: int, key: str) -> None:
    """Append wave ``wave`` (0 or 1) of ``df``, split by a hash of ``key``, as several files."""
    part = df.filter(F.pmod(F.xxhash64(F.col(key)), F.lit(2)) == wave)
    part.repartition(FILES_PER_WAVE).write.mode("append").parquet(folder)


def _two_waves(df: DataFrame, folder: str, key: str, run_stream) -> None:
    land_wave(df, folder, 0, key)
    run_stream()
    land_wave(df, folder, 1, key)
    run_stream()


def stream_spool(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_settings(spark)
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "stream_spool")
    events = t.file_events
    landing, sink = run + "/landing", run + "/sink"

    def go():
        ST.stream_spool(ST.stream_source(spark, landing, events.schema), t.spool_files, sink, run + "/checkpoint")

    _two_waves(events, landing, "event_id", go)
    return ST.read_table(
        spark,
        sink,
        "event_id long, node string, path string, event_ts timestamp, op string, missed boolean, "
        "length long, modification_ts timestamp, is_regular boolean",
    ).select("event_id", "node", "path", "event_ts", "op", "missed", "length", "modification_ts", "is_regular")


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_settings(spark)
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "stream_dedupe")
    L.committed_files(t.archive_objects, t.feeds).write.parquet(run + "/committed")
    committed = spark.read.parquet(run + "/committed")
    landing, sink = run + "/landing", run + "/sink"

    def go():
        ST.stream_dedupe(
            ST.stream_source(spark, landing, t.file_events.schema), committed, t.feeds, sink, run + "/checkpoint"
        )

    _two_waves(t.file_events, landing, "event_id", go)
    return ST.read_table(spark, sink, "node string, path string").select(*FILE_KEY)


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_settings(spark)
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "stream_reject_counts")
    route_files(t.spool_files, t.feeds).write.parquet(run + "/routed")
    routed = spark.read.parquet(run + "/routed")
    landing = run + "/landing"

    def go():
        ST.stream_reject_counts(
            ST.stream_source(spark, landing, t.file_events.schema), routed, run + "/seen", run + "/checkpoint"
        )

    _two_waves(t.file_events, landing, "event_id", go)
    return ST.reject_counts_result(spark, run + "/seen")


def stream_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_settings(spark)
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "stream_size_histogram")
    objects = t.archive_objects.select("bucket", "name", "size", "updated_ts")
    landing = run + "/landing"

    def go():
        ST.stream_size_histogram(
            ST.stream_source(spark, landing, objects.schema), run + "/seen", run + "/checkpoint"
        )

    _two_waves(objects.withColumn("_k", F.concat_ws("/", "bucket", "name")), landing, "_k", go)
    return ST.size_histogram_result(spark, run + "/seen")


def stream_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle events (file added, bundle sealed) from a stream of notifications."""
    ensure_settings(spark)
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "stream_bundles")
    assignable = B.assignable_files(t.spool_files, t.feeds).drop("payload").dropDuplicates(FILE_KEY)
    assignable.write.parquet(run + "/assignable")
    files = spark.read.parquet(run + "/assignable")
    announced = t.file_events.select("event_id", "node", "path")
    landing = run + "/landing"

    def go():
        ev = ST.stream_source(spark, landing, announced.schema)
        # Every path is remembered, so one announced again after any time joins no second bundle.
        first = ev.dropDuplicates(FILE_KEY)
        stream = first.join(files, FILE_KEY)
        ST.stream_bundles(stream, run + "/bundles", run + "/checkpoint")

    _two_waves(announced, landing, "event_id", go)
    return ST.read_table(
        spark,
        run + "/bundles",
        "node string, experiment string, datatype string, date date, path string, bundle_seq int, "
        "event string, bundle_ts timestamp, bundle_id string",
    ).drop("epoch")


def ingest_spool_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive announced files continuously; one row per bundle that was sealed, by size or by age.

    Notifications arrive in two waves by time; after them only time passes."""
    ensure_settings(spark)
    t = Tables(spark, data_dir)
    run = I.RunPaths(new_run_dir(spark, "ingest_spool_stream"))
    gate_rows, state = I.gate(t.feeds, t.datatype_schemas, t.published_schemas)
    gate_rows = gate_rows.cache()
    I.publish_gate_decisions(gate_rows, state, t.feeds, run)
    live = I.started_feeds(t.feeds, gate_rows).cache()
    announced = t.file_events.select("node", "path", "event_ts")
    middle = F.lit(announced.agg(F.percentile_approx("event_ts", 0.5)).first()[0]).cast("timestamp")
    last, age = t.spool_files.agg(F.max("modification_ts")).first()[0], live.agg(F.max("age_max_s")).first()[0]
    end = last + timedelta(seconds=(age or 0) + 1) if last else None
    quiet = spark.createDataFrame([(None, None, end)], announced.schema)
    landing = run.out_dir + "/landing"
    for wave in (announced.filter(F.col("event_ts") <= middle), announced.filter(F.col("event_ts") > middle), quiet):
        wave.coalesce(FILES_PER_WAVE).write.mode("append").parquet(landing)
        events = ST.stream_source(spark, landing, announced.schema, files_per_trigger=FILES_PER_WAVE)
        ST.archive_stream(events, t.spool_files, live, run, run.out_dir + "/checkpoint")
    return spark.read.parquet(run.sealed).select(*B.MANIFEST_COLUMNS)
