"""Shared CTEs and expression builders for the DuckDB reference queries.

The statements in the ``*_sql`` modules specify each query's expected result. They are written for
readability, run on a single machine and share no logic with the Spark jobs. The tests compare the
results of the two implementations.
"""

SYNC_START = "TIMESTAMPTZ '2026-03-10 08:10:00Z'"
EXPORTED_AT = "TIMESTAMPTZ '2026-03-10 12:00:00Z'"
EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00Z'"
SOURCE_PREFIX = "'projects/oldhome/databases/main/documents/'"
DEST_PREFIX = "'projects/newhome/databases/main/documents/'"

IN_PARCELS = "collection_id = 'parcels'"
NOT_JOURNAL = "collection_id <> '_ShadowJournal'"


def rel_path(doc_name: str) -> str:
    """Return SQL that extracts the relative path from a valid document name."""
    return f"substr({doc_name}, strpos({doc_name}, '/documents/') + 11)"


def journal_key(path: str) -> str:
    """Return SQL that computes the journal key for a relative path."""
    return (
        f"translate(to_base64(unhex(sha256({SOURCE_PREFIX} || {path}))), '+/=', '-_')"
    )


def floor_units(ts: str, unit_us: int) -> str:
    """Return SQL that floor-divides a timestamp's epoch microseconds by ``unit_us``."""
    return f"((epoch_us({ts}) - (epoch_us({ts}) % {unit_us} + {unit_us}) % {unit_us}) // {unit_us})"


def floor_time(ts: str, interval_seconds: int) -> str:
    """Return SQL that floors a timestamp to a multiple of ``interval_seconds``."""
    interval_us = interval_seconds * 1_000_000
    return f"make_timestamptz({floor_units(ts, interval_us)} * {interval_us})"


def lag_ms(end_ts: str, start_ts: str) -> str:
    """Return SQL for ``end_ts - start_ts``, with each timestamp floored to milliseconds first."""
    return f"({floor_units(end_ts, 1000)} - {floor_units(start_ts, 1000)})"


def newest(changes: str) -> str:
    """Return a subquery that selects the latest change for each document path."""
    return f"""(
    SELECT * FROM {changes}
    QUALIFY row_number() OVER (PARTITION BY rel_path ORDER BY t DESC, origin DESC, seq) = 1)"""


def with_replay_outcomes(
    changes: str, arrival: str = "seq", key: str = "rel_path"
) -> str:
    """Return a subquery that adds ``prior_hwm`` and ``op`` as if replaying in arrival order."""
    return f"""(
    SELECT *,
           max(t) OVER (PARTITION BY {key} ORDER BY {arrival}
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_hwm,
           CASE WHEN t > greatest(prior_hwm, {EPOCH}) THEN '' ELSE 'NOOP_' END
               || CASE WHEN deleted THEN 'DELETE' ELSE 'WRITE' END AS op
    FROM {changes})"""


def xor_hex_hashes(content_hash: str, predicate: str = "true") -> str:
    """Return an aggregate expression that XORs hex hashes and strips leading zeros."""
    xor = f"bit_xor(unhex(lpad({content_hash}, 64, '0'))::BIT) FILTER ({predicate})"
    return f"coalesce(nullif(ltrim(lower(hex(({xor})::BLOB)), '0'), ''), '0')"


# deliveries: all feed rows. mutations: valid changes. synced: mutations after the sync start.
FEED = f"""
deliveries AS (
    SELECT *, coalesce(payload.new_value.doc_name, '') = '' AS deleted,
           coalesce(nullif(payload.new_value.doc_name, ''),
                    nullif(payload.old_value.doc_name, '')) AS doc_name
    FROM change_events),
mutations AS (
    SELECT 'live' AS origin, delivery_id AS seq, {rel_path("doc_name")} AS rel_path,
           split_part(doc_name, '/', -2) AS collection_id, event_time AS t, received_at, deleted,
           CASE WHEN NOT deleted THEN payload.new_value.fields_json END AS fields_json,
           event_id, payload.old_value.update_time AS previous
    FROM deliveries WHERE contains(doc_name, '/documents/') AND event_time IS NOT NULL),
synced AS (SELECT * FROM mutations WHERE t > {SYNC_START})"""

# outcomes: the deliveries counted in sink metrics, with their operation and lag.
OUTCOMES = f"""{FEED},
outcomes AS (
    SELECT seq, op, rel_path, prior_hwm, received_at, {lag_ms("received_at", "t")} AS lag
    FROM {with_replay_outcomes("synced")}
    UNION ALL
    SELECT delivery_id, 'NOOP_TIMEDELAY', NULL, NULL, received_at, NULL
    FROM change_events WHERE event_time <= {SYNC_START})"""

# responses: scan responses with a valid document name. scanned: responses with an update time
# after the epoch. backfilled: scanned rows, excluding journal paths.
SCAN = f"""
responses AS (
    SELECT 'backfill' AS origin, response_id AS seq, {rel_path("doc.doc_name")} AS rel_path,
           split_part(doc.doc_name, '/', -2) AS collection_id,
           coalesce(doc.update_time, {EPOCH}) AS t, received_at, false AS deleted,
           doc.fields_json AS fields_json
    FROM scan_responses WHERE contains(doc.doc_name, '/documents/')),
scanned AS (SELECT * FROM responses WHERE t > {EPOCH}),
backfilled AS (SELECT * FROM scanned WHERE NOT contains(rel_path, '_ShadowJournal'))"""

VERSIONS = (
    f"{FEED}, {SCAN}, versions AS (FROM mutations UNION ALL BY NAME FROM scanned)"
)

# exported: the union of the source and destination exports, tagged by side.
EXPORTS = f"""
exported AS (
    SELECT *, {rel_path("doc_name")} AS rel_path, split_part(doc_name, '/', -2) AS collection_id
    FROM (SELECT 'src' AS side, * FROM source_docs UNION ALL SELECT 'dst', * FROM dest_docs))"""

# Requires docs(side, rel_path, fields_json). items: recursively flattened values with their hash
# order position, type and hex-encoded bytes. hashed: each document's content hash and full content.
FIELDS = r"""
kinds(member, kind, tag) AS (VALUES
    ('', 'unset', '00'), ('stringValue', 'string', '01'), ('integerValue', 'integer', '02'),
    ('doubleValue', 'double', '03'), ('booleanValue', 'boolean', '04'),
    ('timestampValue', 'timestamp', '05'), ('nullValue', 'null', '06'),
    ('referenceValue', 'reference', '07'), ('geoPointValue', 'geopoint', '08'),
    ('arrayValue', 'array', '09'), ('mapValue', 'map', '0A'), ('bytesValue', 'bytes', '0B')),
nodes AS (
    SELECT side, rel_path, []::INT[][] AS place, '' AS field_path, '' AS parent, '' AS name,
           ('{"mapValue":{"fields":' || coalesce(fields_json, '{}') || '}}')::JSON AS node
    FROM docs
    UNION ALL
    SELECT side, rel_path,
           list_append(place, CASE WHEN is_array THEN [child.key::INT] ELSE list_transform(
               string_split(child.key, ''),
               lambda c: unicode(c) + if(unicode(c) BETWEEN 57344 AND 65535, 2000000, 0)) END),
           CASE WHEN NOT is_array
                THEN field_path || '/' || replace(replace(child.key, '~', '~0'), '/', '~1') END,
           field_path, CASE WHEN is_array THEN '' ELSE child.key END, child.value
    FROM (SELECT *, json_exists(node, '$.arrayValue') AS is_array FROM nodes),
         json_each(coalesce(node -> '$.mapValue.fields', node -> '$.arrayValue.values')) child),
items AS (
    SELECT side, rel_path, place, field_path, parent, name, kind, body, tag || CASE kind
               WHEN 'string' THEN hex(body)
               WHEN 'reference' THEN hex(body)
               WHEN 'integer' THEN hex(body::BIGINT::BIT::BLOB)
               WHEN 'double' THEN hex(body::DOUBLE::BIT::BLOB)
               WHEN 'boolean' THEN if(body = 'true', '01', '00')
               WHEN 'timestamp' THEN hex(epoch(body[:19]::TIMESTAMP)::BIGINT::BIT::BLOB)
                   || hex(rpad(regexp_extract(body, '\.(\d+)', 1), 9, '0')::INT::BIT::BLOB)
               WHEN 'geopoint' THEN hex(coalesce(body ->> 'latitude', '0')::DOUBLE::BIT::BLOB)
                   || hex(coalesce(body ->> 'longitude', '0')::DOUBLE::BIT::BLOB)
               WHEN 'bytes' THEN hex(from_base64(body))
               ELSE '' END AS bytes
    FROM (SELECT *, coalesce(json_keys(node)[1], '') AS member, (node ->> '$.*')[1] AS body
          FROM nodes) JOIN kinds USING (member)),
hashed AS (
    SELECT side, rel_path, list((place, bytes) ORDER BY place) AS content,
           ltrim(sha256(unhex(string_agg(hex(name) || bytes, '' ORDER BY place)[3:])), '0') AS hash
    FROM items GROUP BY ALL)"""

# Requires docs(rel_path). paths: each path with the absolute value of its hash and its shard.
PATHS = """
paths AS (
    SELECT rel_path, split_part(rel_path, '/', -2) AS collection_id,
           least(wrapped, 4294967296 - wrapped) AS h, (h % 100)::INT AS shard
    FROM (
        SELECT rel_path, list_reduce(
            flatten(list_transform(string_split(rel_path, ''), lambda c:
                CASE WHEN unicode(c) < 65536 THEN [unicode(c)::BIGINT]
                     ELSE [55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024] END)),
            lambda total, unit: (total * 31 + unit) % 4294967296) AS wrapped
        FROM (SELECT DISTINCT rel_path FROM docs)))"""

# Requires hashed. pairs: each path with its diff kind, or null if source and destination match.
PAIRS = """
pairs AS (
    SELECT rel_path, split_part(rel_path, '/', -2) AS collection_id,
           s.hash AS src_hash, d.hash AS dst_hash,
           CASE WHEN d.hash IS NULL THEN 'MISSING' WHEN s.hash IS NULL THEN 'EXTRA'
                WHEN s.content <> d.content THEN 'MISMATCH' END AS kind
    FROM (FROM hashed WHERE side = 'src') s FULL JOIN (FROM hashed WHERE side = 'dst') d
    USING (rel_path))"""


def compare_exports(predicate: str) -> str:
    """Return a WITH clause defining ``pairs`` and per-collection ``shards`` on filtered exports."""
    return f"""
WITH RECURSIVE {EXPORTS}, docs AS (FROM exported WHERE {predicate}), {FIELDS}, {PATHS}, {PAIRS},
placed AS (FROM pairs JOIN paths USING (rel_path, collection_id)),
shards AS (
    SELECT *, src_count <> dst_count OR src_sum <> dst_sum AS mismatch
    FROM (SELECT collection_id, shard, count(src_hash) AS src_count, count(dst_hash) AS dst_count,
                 {xor_hex_hashes("src_hash")} AS src_sum, {xor_hex_hashes("dst_hash")} AS dst_sum
          FROM placed GROUP BY collection_id, shard))"""


# metric_lines: one row per sink log entry and metric. live_ops: the live sync's operations.
LOG = r"""
metric_lines AS (
    SELECT DISTINCT entry_id, metric, logged_at,
           nullif(regexp_extract(message, 'source=(\w+)', 1), '') AS source,
           nullif(regexp_extract(message, 'op=(\w+)', 1), '') AS op,
           nullif(regexp_extract(message, 'lag=(\d+)', 1), '')::BIGINT AS lag_ms
    FROM (SELECT *, unnest(['doc_count', 'lag_ms', 'potential_lag_ms']) AS metric FROM sink_logs)
    WHERE service_name = 'live-sink' AND contains(message, 'MIGRATION_METRIC: ' || metric)),
live_ops AS (
    SELECT logged_at, coalesce(op, '') AS op FROM metric_lines
    WHERE metric = 'doc_count' AND source = 'live')"""

# points: deduplicated, non-null metric points. counters: the backfill workers' counter points.
POINTS = """
points AS (SELECT DISTINCT * FROM metric_points WHERE point_value IS NOT NULL),
counters AS (
    FROM points WHERE starts_with(job_name, 'backfill')
                  AND metric_type IN ('doc_count_write', 'doc_count_noop_write'))"""
