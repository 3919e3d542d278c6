"""Curation jobs: which devices dominate a capture and how many rows each keeps."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens import presets
from devicelens.operators import curate, labels
from devicelens.sources.tables import PacketTables
from devicelens.sources.workspace import work_dir, work_table

# Columns shown when a job returns whole packet rows.
PACKET_VIEW_COLUMNS = (
    "packet_id", "capture_file", "file_row", "frame_time", "stream", "device_mac",
    "src_mac", "dst_mac", "src_ip", "dst_ip", "src_port", "dst_port", "highest_layer",
    "http_host", "user_agent", "ttl", "jitter", "eth_size", "payload_length",
    "inter_arrival_time",
)


def _curated(t: PacketTables, min_records: int = presets.MIN_RECORDS) -> DataFrame:
    return curate.curated_devices(
        t.packets, t.category_keywords, t.category_overrides, min_records
    )


def entity_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets per device and percentage of all packets."""
    return curate.entity_distribution(PacketTables(spark, base_dir).packets)


def entity_count_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of packets per device."""
    return curate.entity_count_stats(curate.device_counts(PacketTables(spark, base_dir).packets))


def entity_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices per packet-count band."""
    return curate.entity_count_histogram(
        curate.device_counts(PacketTables(spark, base_dir).packets)
    )


def keyword_categorize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Denied / categorised / uncertain status of each device with enough packets."""
    t = PacketTables(spark, base_dir)
    return curate.keyword_categorize(
        curate.device_counts(t.packets), t.category_keywords, presets.MIN_RECORDS
    )


def apply_category_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword categories with manual overrides for uncertain devices."""
    return _curated(PacketTables(spark, base_dir)).select(
        "device", "status", "category", "overridden"
    )


def category_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices and packets per category, with a total and denied/uncertain counts."""
    return curate.category_rollup(_curated(PacketTables(spark, base_dir)))


def top_per_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices ranked within categories; top denied and uncertain devices."""
    return curate.top_per_group(_curated(PacketTables(spark, base_dir)))


def top_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 largest devices and 5 largest classes."""
    t = PacketTables(spark, base_dir)
    labelled = labels.map_labels(t.packets, t.device_labels)
    return curate.top_entities(t.packets, labelled)


def keep_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets of the categorised devices, all columns kept."""
    t = PacketTables(spark, base_dir)
    selected = _curated(t).filter(F.col("status") == "categorized")
    return curate.keep_entities(t.packets, selected).select(*PACKET_VIEW_COLUMNS)


def balance_undersample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly min(n, max) seeded packets per eligible categorised device."""
    t = PacketTables(spark, base_dir)
    rows = curate.balance_undersample(t.packets, _curated(t))
    return rows.select("packet_id", F.col(presets.DEVICE_COLUMN).alias("device"), "category")


def balance_oversample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices brought to clamp(n, min, max) rows by copies plus a seeded sample."""
    t = PacketTables(spark, base_dir)
    rows = curate.balance_oversample(t.packets, _curated(t))
    return rows.select("packet_id", "copy", F.col(presets.DEVICE_COLUMN).alias("device"))


def balance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before and after balancing per action."""
    return curate.balance_summary(curate.balance_audit(_curated(PacketTables(spark, base_dir))))


def curate_device_dataset(
    spark: SparkSession,
    base_dir: str,
    output_dir: str | None = None,
    min_records: int = presets.MIN_RECORDS,
    min_samples: int = presets.MIN_SAMPLES,
    max_samples: int = presets.MAX_SAMPLES,
) -> DataFrame:
    """End-to-end curation: count, categorise, override, balance, write reports.

    Writes below ``output_dir`` (default: a new folder under the checkpoint root):
    ``balanced/`` (packet rows), ``distribution/`` (packets and percentage per
    device), ``audit/`` (per-device counts) and ``summary.json``. Returns the audit.
    """
    t = PacketTables(spark, base_dir)
    out = output_dir or work_dir(spark, "curation")
    # One pass over packets feeds both curation and the distribution report.
    all_counts = work_table(curate.device_packet_counts(t.packets), "device-counts")
    curated = curate.curated_devices(
        t.packets,
        t.category_keywords,
        t.category_overrides,
        min_records,
        counts=all_counts.filter(F.col("device").isNotNull()),
    ).persist()
    audit = curate.balance_audit(curated, min_samples, max_samples)
    balanced = curate.balance_undersample(
        t.packets, curated, min_samples, max_samples
    )
    balanced.write.mode("errorifexists").parquet(f"{out}/balanced")
    curate.distribution_from_counts(all_counts).write.parquet(f"{out}/distribution")
    audit.write.parquet(f"{out}/audit")
    written_audit = spark.read.parquet(f"{out}/audit")
    summary = curate.balance_summary(written_audit, min_samples, max_samples)
    per_category = curate.category_counts_json(written_audit)
    doc = {
        "parameters": {
            "min_records": min_records,
            "min_samples": min_samples,
            "max_samples": max_samples,
            "seed": presets.SEED,
        },
        "actions": [r.asDict() for r in summary.collect()],
        "devices_per_category": dict(per_category.first()["devices_per_category"] or {}),
    }
    json_text = json.dumps(doc, sort_keys=True, default=str)
    spark.createDataFrame([(json_text,)], "summary string").coalesce(1).write.text(
        f"{out}/summary.json"
    )
    curated.unpersist()
    return written_audit


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Tables are registered as views under their names. Each statement states what the
# job of the same name returns.

DEVICE_COUNTS_CTE = """
device_counts AS (
    SELECT device_mac AS device, count(DISTINCT packet_id) AS packets
    FROM packets WHERE device_mac IS NOT NULL GROUP BY device_mac
)"""

ENTITY_DISTRIBUTION_SQL = f"""
WITH {DEVICE_COUNTS_CTE}
SELECT device, packets,
       round(100.0 * packets / (SELECT count(DISTINCT packet_id) FROM packets), 2) AS percentage
FROM device_counts
"""

ENTITY_COUNT_STATS_SQL = f"""
WITH {DEVICE_COUNTS_CTE}
SELECT count(*) AS devices, sum(packets)::BIGINT AS packets, sum(packets) / count(*) AS per_device,
       max(packets) AS max_count, min(packets) AS min_count, median(packets)::DOUBLE AS median_count,
       avg(packets) AS mean_count, stddev_samp(packets) AS std_count
FROM device_counts
"""

ENTITY_COUNT_HISTOGRAM_SQL = f"""
WITH {DEVICE_COUNTS_CTE},
bands(band, band_order, lo, hi) AS (VALUES
    ('<100', 0, 0, 100), ('100-1K', 1, 100, 1000), ('1K-10K', 2, 1000, 10000),
    ('10K-50K', 3, 10000, 50000), ('50K-100K', 4, 50000, 100000), ('>100K', 5, 100000, NULL))
SELECT band, band_order::INT AS band_order, count(d.packets)::BIGINT AS devices,
       100.0 * count(d.packets) / (SELECT count(*) FROM device_counts) AS percentage
FROM bands b LEFT JOIN device_counts d ON d.packets >= b.lo AND (b.hi IS NULL OR d.packets < b.hi)
GROUP BY band, band_order
"""

KEYWORD_CTE = DEVICE_COUNTS_CTE + """,
eligible AS (SELECT * FROM device_counts WHERE packets >= 1000),
hits AS (
    SELECT e.device, max(CASE WHEN k.priority = 0 THEN 1 ELSE 0 END) AS denied,
           arg_min(k.category, k.priority) FILTER (WHERE k.priority > 0) AS cat
    FROM eligible e JOIN category_keywords k ON contains(lower(e.device), k.keyword)
    GROUP BY e.device
),
keyworded AS (
    SELECT e.device, e.packets,
           CASE WHEN h.denied = 1 THEN 'denied' WHEN h.cat IS NOT NULL THEN 'categorized'
                ELSE 'uncertain' END AS status,
           CASE WHEN h.denied = 1 THEN NULL ELSE h.cat END AS category
    FROM eligible e LEFT JOIN hits h USING (device)
),
valid_overrides AS (
    SELECT device, category FROM category_overrides
    WHERE category IN (SELECT category FROM category_keywords WHERE priority > 0)
),
curated AS (
    SELECT k.device, k.packets,
           CASE WHEN k.status = 'uncertain' AND v.category IS NOT NULL THEN 'categorized' ELSE k.status END AS status,
           CASE WHEN k.status = 'uncertain' AND v.category IS NOT NULL THEN v.category ELSE k.category END AS category,
           (k.status = 'uncertain' AND v.category IS NOT NULL) AS overridden
    FROM keyworded k LEFT JOIN valid_overrides v ON v.device = k.device
),
audit AS (
    SELECT device, category, packets AS original_count,
           (CASE WHEN packets < 1000 THEN 0 ELSE least(packets, 10000) END)::BIGINT AS final_count
    FROM curated WHERE status = 'categorized'
)"""

KEYWORD_CATEGORIZE_SQL = f"WITH {KEYWORD_CTE} SELECT device, packets, status, category FROM keyworded"

APPLY_CATEGORY_OVERRIDES_SQL = f"WITH {KEYWORD_CTE} SELECT device, status, category, overridden FROM curated"

CATEGORY_ROLLUP_SQL = f"""
WITH {KEYWORD_CTE}
SELECT status, category, count(*)::BIGINT AS devices, sum(packets)::BIGINT AS packets
FROM curated GROUP BY status, category
UNION ALL
SELECT 'total', NULL, count(*)::BIGINT, coalesce(sum(packets), 0)::BIGINT FROM curated WHERE status = 'categorized'
"""

TOP_PER_GROUP_SQL = f"""
WITH {KEYWORD_CTE},
ranked AS (
    SELECT status, category, device, packets,
           row_number() OVER (PARTITION BY status, category ORDER BY packets DESC, device) AS rank
    FROM curated
)
SELECT status, category, rank::INT AS rank, device, packets FROM ranked
WHERE status = 'categorized' OR (status = 'denied' AND rank <= 10) OR (status = 'uncertain' AND rank <= 15)
"""

CURATE_DEVICE_DATASET_SQL = f"""
WITH {KEYWORD_CTE}
SELECT device, category, original_count, final_count, final_count > 0 AS included FROM audit
"""

BALANCE_SUMMARY_SQL = f"""
WITH {KEYWORD_CTE},
actions AS (
    SELECT *, CASE WHEN original_count < 1000 THEN 'skipped' WHEN original_count > 10000 THEN 'down'
                   ELSE 'kept' END AS action
    FROM audit
)
SELECT action, count(*)::BIGINT AS devices, sum(original_count)::BIGINT AS rows_before,
       sum(final_count)::BIGINT AS rows_after, NULL::DOUBLE AS mean_after
FROM actions GROUP BY action
UNION ALL
SELECT 'all', count(*)::BIGINT, coalesce(sum(original_count), 0)::BIGINT, coalesce(sum(final_count), 0)::BIGINT,
       sum(final_count) / nullif(count(*) FILTER (WHERE original_count >= 1000), 0)
FROM actions
"""

TOP_ENTITIES_SQL = f"""
WITH {DEVICE_COUNTS_CTE},
labelled AS (
    SELECT DISTINCT p.packet_id, l.device_class FROM packets p
    JOIN device_labels l ON p.device_mac = l.device_name
),
classes AS (SELECT device_class AS name, count(*) AS packets FROM labelled GROUP BY device_class),
d AS (
    SELECT 'device' AS kind, row_number() OVER (ORDER BY packets DESC, device) AS rank, device AS name, packets,
           100.0 * packets / (SELECT count(DISTINCT packet_id) FROM packets) AS share
    FROM device_counts
),
c AS (
    SELECT 'class' AS kind, row_number() OVER (ORDER BY packets DESC, name) AS rank, name, packets,
           100.0 * packets / (SELECT count(*) FROM labelled) AS share
    FROM classes
)
SELECT kind, rank::INT AS rank, name, packets, share FROM d WHERE rank <= 20
UNION ALL
SELECT kind, rank::INT, name, packets, share FROM c WHERE rank <= 5
"""


def approx_device_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-estimated distinct packets per device and capture day."""
    return curate.approx_daily_device_counts(PacketTables(spark, base_dir).packets)


def device_protocol_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each transport protocol in every device's daily packets."""
    return curate.device_protocol_mix(PacketTables(spark, base_dir).packets)


DEVICE_PROTOCOL_MIX_SQL = """
WITH d AS (
    SELECT DISTINCT ON (packet_id) packet_id, device_mac AS device, CAST(frame_time AS DATE) AS day,
           l4_tcp, l4_udp
    FROM packets WHERE device_mac IS NOT NULL
),
p AS (
    SELECT device, day,
           CASE WHEN coalesce(TRY_CAST(trunc(CASE WHEN regexp_matches(regexp_replace(l4_tcp, '^\\s+|\\s+$', '', 'g'),
                     '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     THEN TRY_CAST(regexp_replace(l4_tcp, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END) AS INTEGER), 0) = 1
                THEN 'TCP'
                WHEN coalesce(TRY_CAST(trunc(CASE WHEN regexp_matches(regexp_replace(l4_udp, '^\\s+|\\s+$', '', 'g'),
                     '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     THEN TRY_CAST(regexp_replace(l4_udp, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END) AS INTEGER), 0) = 1
                THEN 'UDP' ELSE 'Other' END AS protocol
    FROM d
)
SELECT device, day, protocol, count(*) AS packets,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY device, day) AS share
FROM p GROUP BY device, day, protocol
"""
