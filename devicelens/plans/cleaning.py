"""Cleaning and schema jobs over the packet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from devicelens import presets
from devicelens.operators import clean, labels, schema
from devicelens.sources.tables import PacketTables

# Numeric columns shown by the numeric coercion job (all numerics are converted).
NUMERIC_VIEW_COLUMNS = (
    "ttl", "jitter", "dns_interval", "ntp_interval", "payload_entropy", "tcp_window_size",
    "eth_size", "payload_length", "inter_arrival_time", "stream_1_mean",
    "stream_jitter_1_var", "dns_len_qry", "http_content_len", "icmp_data_size",
)


def _roles(t: PacketTables) -> schema.ColumnRoles:
    return schema.roles_for(t.packets, t.role_lists)


def blank_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blank categorical cells become null; other text is kept exactly."""
    t = PacketTables(spark, base_dir)
    return clean.blank_to_null(t.packets, list(_roles(t).categorical))


def coerce_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """TCP/UDP flag text to 0/1 integers."""
    return clean.coerce_flags(PacketTables(spark, base_dir).packets)


def sentinel_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """TLS version as a canonical number string, -2.0 for junk or missing."""
    return clean.sentinel_category(PacketTables(spark, base_dir).packets)


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every numeric feature parsed to double; shows a representative subset of columns."""
    t = PacketTables(spark, base_dir)
    converted = clean.coerce_numeric(t.packets, list(_roles(t).numeric))
    return converted.select("packet_id", *[c for c in NUMERIC_VIEW_COLUMNS if c in converted.columns])


def derive_protocol(spark: SparkSession, base_dir: str) -> DataFrame:
    """TCP / UDP / Other per packet from its flags."""
    return clean.derive_protocol(PacketTables(spark, base_dir).packets)


def drop_blank_or_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets whose TCP window size is not zero (missing kept)."""
    return clean.drop_blank_or_zero(PacketTables(spark, base_dir).packets)


def fill_missing_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing categoricals replaced by the 'nan' token."""
    t = PacketTables(spark, base_dir)
    return clean.fill_missing_category(t.packets, list(_roles(t).categorical), presets.MISSING_TOKEN)


def observed_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 presence mask per distinct packet over the features, before any fill."""
    t = PacketTables(spark, base_dir)
    r = _roles(t)
    rows = labels.distinct_packets(t.packets)
    return rows.select(
        presets.PACKET_ID,
        clean.observed_mask_expr(rows, list(r.categorical), list(r.numeric)).alias("mask"),
    )


def holdout_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-ones mask with the last feature hidden, per distinct packet."""
    t = PacketTables(spark, base_dir)
    n = len(_roles(t).require_features().features)
    return (
        t.packets.select(presets.PACKET_ID)
        .distinct()
        .select(presets.PACKET_ID, clean.holdout_mask_expr(n).alias("mask"))
    )


def detect_entity_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column that names the device, and the manifest's variant."""
    return schema.entity_column_report(PacketTables(spark, base_dir).packets)


def column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role of every packets column."""
    t = PacketTables(spark, base_dir)
    return schema.column_roles(t.packets, t.role_lists)


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature order: categoricals then numerics."""
    t = PacketTables(spark, base_dir)
    return schema.select_features(t.packets, t.role_lists)


def feature_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table and packed positions of every feature."""
    t = PacketTables(spark, base_dir)
    return schema.feature_index(t.packets, t.role_lists)


def typed_table_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roles of the labelled packet table as a typed table with a target column."""
    t = PacketTables(spark, base_dir)
    from devicelens.operators.labels import map_labels

    table = map_labels(t.packets, t.device_labels)
    roles = _roles(t)
    skip = set(roles.label_source) | set(roles.excluded) | {"device_class"}
    flags = {c: roles.role_of(c) == "categorical" for c in table.columns if c not in skip}
    return schema.typed_table_roles(table, "device_class", flags)


def union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """Bag union aligned on column names; a column absent on one side is null there."""
    return first.unionByName(second, allowMissingColumns=True)




# ---------------------------------------------------------------- reference SQL (DuckDB)

def _parsed_sql(column: str) -> str:
    """DuckDB text-to-double parse matching the library's lenient parser."""
    t = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _flag_sql(column: str) -> str:
    return f"coalesce(TRY_CAST(trunc({_parsed_sql(column)}) AS INTEGER), 0)"


COERCE_FLAGS_SQL = f"""
SELECT packet_id, {_flag_sql('l4_tcp')} AS l4_tcp, {_flag_sql('l4_udp')} AS l4_udp FROM packets
"""

SENTINEL_CATEGORY_SQL = f"""
SELECT packet_id, printf('%.1f', coalesce({_parsed_sql('handshake_version')}, -2.0)) AS handshake_version
FROM packets
"""

DERIVE_PROTOCOL_SQL = f"""
SELECT packet_id,
       CASE WHEN {_flag_sql('l4_tcp')} = 1 THEN 'TCP' WHEN {_flag_sql('l4_udp')} = 1 THEN 'UDP' ELSE 'Other' END
       AS protocol
FROM packets
"""

DROP_BLANK_OR_ZERO_SQL = f"""
SELECT packet_id, v AS tcp_window_size FROM (
    SELECT packet_id, CASE WHEN tcp_window_size = ' ' THEN 0.0 ELSE {_parsed_sql('tcp_window_size')} END AS v
    FROM packets
) WHERE v IS DISTINCT FROM 0.0
"""

_CATEGORICALS = (
    "eth_src_oui", "eth_dst_oui", "src_port", "dst_port", "port_class_dst", "l4_tcp", "l4_udp",
    "highest_layer", "handshake_version", "handshake_ciphersuites", "tls_server",
    "http_request_method", "http_response_code", "http_content_type", "http_host", "http_uri",
    "user_agent", "dns_server", "dns_query_type", "icmp_type", "icmp_checksum_status",
)


def _blank_sql(column: str) -> str:
    return f"(CASE WHEN regexp_matches({column}, '^\\s*$') THEN NULL ELSE {column} END)"


BLANK_TO_NULL_SQL = (
    "SELECT packet_id, "
    + ", ".join(f"{_blank_sql(c)} AS {c}" for c in _CATEGORICALS)
    + " FROM packets"
)

FILL_MISSING_CATEGORY_SQL = (
    "SELECT packet_id, "
    + ", ".join(f"coalesce({_blank_sql(c)}, 'nan') AS {c}" for c in _CATEGORICALS)
    + " FROM packets"
)

_VIEW_TEXT_NUMERICS = ("ttl", "jitter", "dns_interval", "ntp_interval", "payload_entropy", "tcp_window_size")
_VIEW_DOUBLE_NUMERICS = (
    "eth_size", "payload_length", "inter_arrival_time", "stream_1_mean", "stream_jitter_1_var",
    "dns_len_qry", "http_content_len", "icmp_data_size",
)

COERCE_NUMERIC_SQL = (
    "SELECT packet_id, "
    + ", ".join(f"{_parsed_sql(c)} AS {c}" for c in _VIEW_TEXT_NUMERICS)
    + ", "
    + ", ".join(f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}" for c in _VIEW_DOUBLE_NUMERICS)
    + " FROM packets"
)
