"""Feed configuration: one row per node, experiment and datatype archived.

Feeds are configuration-sized (they grow with the fleet, not with the data),
so the per-node catalogue built here is broadcast to the file-level stages
after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolkeeper.functions import names
from spoolkeeper.operators.common import bounded_broadcast, first_by_order

FEED_KEY = ["node", "experiment", "datatype"]


def distinct_feeds(feeds: DataFrame) -> DataFrame:
    """One row per (node, experiment, datatype): the lowest feed_id wins."""
    return first_by_order(feeds, FEED_KEY, ["feed_id"])


def parse_node_names(feeds: DataFrame) -> DataFrame:
    """Machine and site of each distinct node name; invalid names are flagged."""
    nodes = feeds.select("node").distinct()
    machine = names.node_machine(F.col("node"))
    return nodes.select(
        "node",
        machine.alias("machine"),
        names.node_site(F.col("node")).alias("site"),
        machine.isNotNull().alias("valid"),
    )


def resolve_layout(feeds: DataFrame) -> DataFrame:
    """Spool directory, object prefixes, schema object and organization error per feed."""
    f = distinct_feeds(feeds)
    org = F.coalesce(F.col("organization"), F.lit(""))
    is_v1 = F.col("data_root").contains("autoload/v1")
    error = (
        F.when(is_v1 & (org != ""), F.lit("org_forbidden"))
        .when(~is_v1 & (org == ""), F.lit("org_required"))
        .when(~is_v1 & ~org.rlike(names.ORG_RE), F.lit("org_invalid"))
        .otherwise(F.lit(None))
    )
    org_part = F.when(org != "", F.concat(org, F.lit("/"))).otherwise(F.lit(""))
    root = F.col("data_root")
    return f.select(
        "node",
        "experiment",
        "datatype",
        org.alias("org"),
        F.concat_ws("/", "spool_root", "experiment", "datatype").alias("spool_dir"),
        F.concat(root, F.lit("/"), org_part, F.col("experiment"), F.lit("/"), F.col("datatype")).alias(
            "data_prefix"
        ),
        F.concat(root, F.lit("/"), org_part, F.col("experiment"), F.lit("/" + names.INDEX_DATATYPE)).alias(
            "index_prefix"
        ),
        F.concat(root, F.lit("/tables/"), F.col("experiment"), F.lit("/"), F.col("datatype"), F.lit(".table.json")).alias(
            "schema_object"
        ),
        error.alias("error"),
    )


def feed_settings(feeds: DataFrame) -> DataFrame:
    """Distinct feeds with layout, node parts and every setting the archiver needs."""
    f = distinct_feeds(feeds)
    layout = resolve_layout(feeds)
    machine = names.node_machine(F.col("node"))
    site = names.node_site(F.col("node"))
    return (
        f.join(layout, FEED_KEY)
        .withColumn("machine", machine)
        .withColumn("site", site)
        .withColumn("node_valid", machine.isNotNull())
        .withColumn("layout_error", F.col("error"))
        .drop("error")
    )


FEED_FIELDS = [
    "feed_id",
    "experiment",
    "datatype",
    "spool_dir",
    "extensions",
    "size_max",
    "age_max_s",
    "missed_age_s",
    "bucket",
    "data_prefix",
    "index_prefix",
    "version",
    "git_commit",
    "machine",
    "site",
    "node_valid",
    "layout_error",
    "upload_schema",
]


def feed_catalog(feeds: DataFrame) -> DataFrame:
    """One row per node holding its feeds, longest spool directory first."""
    s = feed_settings(feeds)
    entry = F.struct(
        (-F.length("spool_dir")).alias("_order_len"),
        *[F.col(c) for c in FEED_FIELDS],
    )
    return s.groupBy("node").agg(F.array_sort(F.collect_list(entry)).alias("_feeds"))


def attach_feed(files: DataFrame, feeds: DataFrame, path_col: str = "clean_path") -> DataFrame:
    """Add the feed whose spool directory is a plain prefix of ``path_col``.

    The join is on node only, against a broadcast per-node catalogue, so the
    file side is never shuffled here, however skewed the nodes are. A path
    matching several feeds of its node takes the longest spool directory,
    then the lowest feed_id. Files without a feed keep null feed columns.
    """
    catalog = bounded_broadcast(feed_catalog(feeds))
    joined = files.join(catalog, "node", "left")
    path = F.col(path_col)
    match = F.try_element_at(
        F.filter(F.col("_feeds"), lambda e: path.startswith(e["spool_dir"])),
        F.lit(1),
    )
    out = joined.withColumn("_feed", match)
    return out.select(
        *[c for c in files.columns],
        *[F.col("_feed")[c].alias(c) for c in FEED_FIELDS if c not in files.columns],
    )


# Reference SQL (DuckDB, tables registered under their names) stating what
# resolve_layout and parse_node_names return; the tests compare both.
RESOLVE_LAYOUT_SQL = r"""
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY node, experiment, datatype ORDER BY feed_id) AS rn FROM feeds
  ) WHERE rn = 1
), g AS (
  SELECT *, coalesce(organization, '') AS org, contains(data_root, 'autoload/v1') AS v1 FROM f
)
SELECT node, experiment, datatype, org,
  spool_root || '/' || experiment || '/' || datatype AS spool_dir,
  data_root || '/' || CASE WHEN org <> '' THEN org || '/' ELSE '' END || experiment || '/' || datatype AS data_prefix,
  data_root || '/' || CASE WHEN org <> '' THEN org || '/' ELSE '' END || experiment || '/index1' AS index_prefix,
  data_root || '/tables/' || experiment || '/' || datatype || '.table.json' AS schema_object,
  CASE WHEN v1 AND org <> '' THEN 'org_forbidden'
       WHEN NOT v1 AND org = '' THEN 'org_required'
       WHEN NOT v1 AND NOT regexp_full_match(org, '[a-z0-9]+') THEN 'org_invalid' END AS error
FROM g
"""

PARSE_NODE_NAMES_SQL = r"""
WITH n AS (SELECT DISTINCT node FROM feeds), p AS (
  SELECT node,
    coalesce(nullif(regexp_extract(node, '^([a-z]+[0-9]+)\.([a-z]{3}[0-9]{2})\.[a-z0-9-]+(?:\.[a-z0-9-]+)+$', 1), ''),
             nullif(regexp_extract(node, '^(?:[a-z]+-)?([a-z]+[0-9]+)-([a-z]{3}[0-9]{2})\.[a-z0-9-]+\.[a-z0-9-]+(?:\.[a-z0-9-]+)+$', 1), '')) AS machine,
    coalesce(nullif(regexp_extract(node, '^([a-z]+[0-9]+)\.([a-z]{3}[0-9]{2})\.[a-z0-9-]+(?:\.[a-z0-9-]+)+$', 2), ''),
             nullif(regexp_extract(node, '^(?:[a-z]+-)?([a-z]+[0-9]+)-([a-z]{3}[0-9]{2})\.[a-z0-9-]+\.[a-z0-9-]+(?:\.[a-z0-9-]+)+$', 2), '')) AS site
  FROM n
)
SELECT node, machine, site, machine IS NOT NULL AS valid FROM p
"""
