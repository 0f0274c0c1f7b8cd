"""Ready-to-run jobs: each takes a session and the folder holding the fleet
tables (one Parquet dataset per table) and returns its result DataFrame.

Jobs that write (objects, ledger, quarantine, registry) use a fresh run
folder below the session's shared work root (see :mod:`spoolkeeper.session`)
and return what they committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoolkeeper.operators import archive_reports as AR
from spoolkeeper.operators import audit as A
from spoolkeeper.operators import bundles as B
from spoolkeeper.operators import feeds as FD
from spoolkeeper.operators import ledger as L
from spoolkeeper.operators import payloads as P
from spoolkeeper.operators import reconcile as RC
from spoolkeeper.operators import reports as R
from spoolkeeper.operators import schemas as S
from spoolkeeper.operators import validate as V
from spoolkeeper.plans import compact, ingest as I, warehouse
from spoolkeeper.plans.file_index import FileIndex
from spoolkeeper.session import ensure_settings, new_run_dir
from spoolkeeper.sources.tables import Tables

# Cut-off of the missed-file scan over the fleet tables: the day after the
# last spool directory date.
AS_OF = dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc)

# Declared fields of the dnscheck/resolver1 datatype, for the typed load.
RESOLVER1_SCHEMA = T.StructType(
    [
        T.StructField("UUID", T.StringType()),
        T.StructField("Query", T.StringType()),
        T.StructField("QType", T.StringType()),
        T.StructField("Answers", T.ArrayType(T.StringType())),
        T.StructField("Rcode", T.LongType()),
        T.StructField("ElapsedMs", T.DoubleType()),
    ]
)


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    ensure_settings(spark)
    return Tables(spark, data_dir)


# ---- feeds and validation -------------------------------------------------


def resolve_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.resolve_layout(_tables(spark, data_dir).feeds)


def parse_node_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.parse_node_names(_tables(spark, data_dir).feeds)


def scan_spool(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return t.spool_files.select("node", "path", "modification_ts", "length", "is_regular", "content").dropDuplicates(
        ["node", "path"]
    )


def filter_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return V.filter_extensions(t.spool_files, t.feeds)


def validate_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return V.validate_paths(t.spool_files, t.feeds)


def partition_date(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return V.partition_date(t.spool_files, t.feeds)


def validate_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return V.validate_sizes(t.file_events, t.spool_files, t.feeds)


def validate_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.validate_json(_tables(spark, data_dir).spool_files)


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    routed = V.route_files(t.spool_files, t.feeds)
    V.write_quarantine(routed, new_run_dir(spark, "route_files") + "/quarantine")
    return routed


def find_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return V.find_missed(t.spool_files, t.file_events, t.feeds, AS_OF)


def reconcile_rescan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return RC.reconcile_rescan(t.spool_files, t.spool_rescans, t.file_events, t.archive_objects, t.feeds)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return R.reject_summary(V.route_files(t.spool_files, t.feeds))


# ---- bundles ----------------------------------------------------------------


def _plan(spark: SparkSession, data_dir: str, **kw) -> B.BundlePlan:
    t = _tables(spark, data_dir)
    return B.plan_bundles(t.spool_files, t.feeds, **kw)


def pack_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _plan(spark, data_dir, use_age=False).assigned
    return a.select("node", "path", "experiment", "datatype", "date", "bundle_seq")


def pack_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _plan(spark, data_dir, use_size=False).assigned
    return a.select("node", "path", "experiment", "datatype", "date", "bundle_seq")


def assign_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _plan(spark, data_dir).assigned
    return a.select(
        "node", "path", "experiment", "datatype", "date", "status", "bundle_seq", "bundle_ts", "bundle_id", "seal_reason"
    )


def wrap_standard_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).lines().select("node", "path", "bundle_id", "line", "line_size")


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _plan(spark, data_dir).index_entries()
    return e.select(
        "node", "experiment", "datatype", "bundle_id", "ordinal", "Filename", "Size", "TimeAdded", "index_line"
    )


def name_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _plan(spark, data_dir).named()
    return n.select(
        "node", "experiment", "datatype", "date", "bundle_id", "data_object", "index_object", "archive_url"
    ).dropDuplicates(["node", "experiment", "datatype", "bundle_id"])


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _plan(spark, data_dir).assigned.filter(F.col("status") == "accepted")
    return a.select("node", "experiment", "datatype", "bundle_id", "path", "ordinal", "running_size")


def bundle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _plan(spark, data_dir).manifest()
    return m.select(*B.MANIFEST_COLUMNS, "filenames", "bad_files", "consistent")


def bundle_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    plan = B.plan_bundles(t.spool_files, t.feeds)
    return R.bundle_fill_report(plan.manifest(), FD.distinct_feeds(t.feeds))


def plan_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return I.plan_only(t.spool_files, t.feeds, t.datatype_schemas, t.published_schemas)


# ---- writing and committing ----------------------------------------------------


def ingest_spool_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    out = new_run_dir(spark, "ingest_spool_batch")
    return I.ingest_spool_batch(t.spool_files, t.feeds, t.datatype_schemas, t.published_schemas, out)


def write_data_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    run = I.RunPaths(new_run_dir(spark, "write_data_bundles"))
    plan = I.persist_assignment(B.plan_bundles(t.spool_files, t.feeds), run)
    written = I.write_bundles(plan, run)
    return written.select(
        "bucket",
        "data_object",
        "n_lines",
        F.col("data_uncompressed").alias("uncompressed_bytes"),
        F.col("data_compressed").alias("compressed_bytes"),
    )


def write_index_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    run = I.RunPaths(new_run_dir(spark, "write_index_bundles"))
    plan = I.persist_assignment(B.plan_bundles(t.spool_files, t.feeds), run)
    written = I.write_bundles(plan, run)
    return written.select("bucket", "index_object", "n_entries", F.col("index_compressed").alias("compressed_bytes"))


def commit_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    run = I.RunPaths(new_run_dir(spark, "commit_bundles"))
    plan = I.persist_assignment(B.plan_bundles(t.spool_files, t.feeds), run)
    I.commit(plan, I.write_bundles(plan, run), run)
    return L.read_ledger(spark, run.ledger).select(*L.LEDGER_COLUMNS)


def purge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    run = I.RunPaths(new_run_dir(spark, "purge_sources"))
    plan = I.persist_assignment(B.plan_bundles(t.spool_files, t.feeds), run)
    I.commit(plan, I.write_bundles(plan, run), run)
    return I.purge_report(L.read_ledger(spark, run.ledger))


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    out = new_run_dir(spark, "resume_ingest")
    return I.resume_ingest(t.spool_files, t.feeds, t.datatype_schemas, t.published_schemas, t.archive_objects, out)


def replay_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    out = new_run_dir(spark, "replay_late_files")
    return I.replay_late_files(t.spool_files, t.file_events, t.feeds, t.archive_objects, out, AS_OF)


# ---- pending files and committed state ---------------------------------------


def dedupe_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return L.dedupe_pending(t.file_events, t.archive_objects, t.feeds)


def ack_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    out = new_run_dir(spark, "ack_files")
    I.ingest_spool_batch(t.spool_files, t.feeds, t.datatype_schemas, t.published_schemas, out).count()
    pending = L.dedupe_pending(t.file_events, t.archive_objects, t.feeds)
    return L.ack_files(pending, L.read_ledger(spark, I.RunPaths(out).ledger))


def lookup_files(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """In which bundles the archive holds each spool file.

    An index kept in ``index_dir`` from run to run only takes in new objects."""
    t = _tables(spark, data_dir)
    index = FileIndex(spark, index_dir or new_run_dir(spark, "lookup_files"))
    index.update(t.archive_objects)
    return index.lookup(t.spool_files, t.feeds)


def spool_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    checked = V.checked_files(t.spool_files, t.feeds)
    return R.spool_backlog(checked, L.lookup_files(t.spool_files, t.archive_objects, t.feeds))


# ---- archive reading and audit ---------------------------------------------------


def read_data_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    from spoolkeeper.sources.archive import read_data_bundles as read

    return read(_tables(spark, data_dir).archive_objects).drop("parsed")


def read_index_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    from spoolkeeper.sources.archive import read_index_bundles as read

    return read(_tables(spark, data_dir).archive_objects).drop("line")


def sibling_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sibling_paths(_tables(spark, data_dir).archive_objects)


def audit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_pairs(_tables(spark, data_dir).archive_objects)


def audit_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_membership(_tables(spark, data_dir).archive_objects)


def audit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_order(_tables(spark, data_dir).archive_objects)


def audit_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_sizes(_tables(spark, data_dir).archive_objects)


def audit_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit_archive(_tables(spark, data_dir).archive_objects)


def find_damaged_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.find_damaged_objects(_tables(spark, data_dir).archive_objects)


def repair_missing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    from spoolkeeper.sources import objects as O

    rows = A.repair_missing_index(_tables(spark, data_dir).archive_objects)
    root = new_run_dir(spark, "repair_missing_index") + "/objects"
    staged = rows.select(
        "bucket",
        "index_object",
        "ordinal",
        F.to_json(F.struct("Filename", "Size", "TimeAdded")).alias("text"),
    )
    O.write_line_objects(staged, root, "index_object").count()
    return rows.select("index_object", "ordinal", "Filename", "Size", "TimeAdded")


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.archive_gaps(_tables(spark, data_dir).archive_objects)


def daily_archive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.daily_archive_summary(_tables(spark, data_dir).archive_objects)


def id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.id_mismatches(_tables(spark, data_dir).archive_objects)


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.find_duplicates(_tables(spark, data_dir).archive_objects)


def bundle_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.bundle_size_histogram(_tables(spark, data_dir).archive_objects)


def approx_distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.approx_distinct_measurements(_tables(spark, data_dir).archive_objects)


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.load_table(_tables(spark, data_dir).archive_objects, "dnscheck", "resolver1", RESOLVER1_SCHEMA)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole archive into typed tables, one per datatype with a published schema."""
    t = _tables(spark, data_dir)
    return warehouse.Warehouse(spark, new_run_dir(spark, "load_warehouse")).load(t.archive_objects, t.published_schemas)


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each node's data objects of a day into few large ones."""
    return compact.compact_archive(_tables(spark, data_dir).archive_objects, new_run_dir(spark, "compact_archive"))


def upsert_archive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from spoolkeeper.operators.upsert import ArchiveTable

    table = ArchiveTable(new_run_dir(spark, "upsert_archive_table") + "/archive_table")
    table.merge(_tables(spark, data_dir).archive_objects)
    return table.read().select(*AR.UPSERT_COLUMNS)


# ---- schemas ---------------------------------------------------------------------


def _schema_state(spark: SparkSession, data_dir: str) -> S.SchemaState:
    t = _tables(spark, data_dir)
    return S.SchemaState(t.datatype_schemas, t.published_schemas)


def load_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return S.load_schemas(t.datatype_schemas, t.published_schemas)


def validate_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _schema_state(spark, data_dir).validated


def compose_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _schema_state(spark, data_dir).composed


def flatten_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _schema_state(spark, data_dir).flat


def diff_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _schema_state(spark, data_dir).diff()


def classify_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _schema_state(spark, data_dir).classify()


def publish_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.publish(_schema_state(spark, data_dir), new_run_dir(spark, "publish_schemas"))


def schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    out = I.RunPaths(new_run_dir(spark, "schema_gate"))
    rows, state = I.gate(t.feeds, t.datatype_schemas, t.published_schemas)
    rows = rows.cache()
    I.publish_gate_decisions(rows, state, t.feeds, out)
    return rows


# ---- payload analysis ------------------------------------------------------------


def check_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.check_conformance(t.archive_objects, _schema_state(spark, data_dir).flat)


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.field_fill_rates(t.archive_objects, _schema_state(spark, data_dir).flat)


def infer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.infer_schemas(t.spool_files, t.feeds)


def sample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.sample_documents(t.spool_files, t.feeds, k=100, seed=42)


# ---- spool reports -----------------------------------------------------------------


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return R.late_arrivals(V.checked_files(t.spool_files, t.feeds))


def top_nodes_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_nodes_by_bytes(_tables(spark, data_dir).spool_files, 10)


def spool_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return R.spool_daily_volume(V.route_files(t.spool_files, t.feeds))


def file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return R.file_size_quantiles(V.route_files(t.spool_files, t.feeds))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return R.arrival_lag_quantiles(t.file_events, t.spool_files)
