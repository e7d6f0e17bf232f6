"""DuckDB reference SQL for the queries in `tidemark.queries.verification`."""

from tidemark.queries.shared_sql import (
    EXPORTED_AT,
    EXPORTS,
    FEED,
    FIELDS,
    IN_PARCELS,
    NOT_JOURNAL,
    PAIRS,
    SCAN,
    SYNC_START,
    VERSIONS,
    compare_exports,
    journal_key,
    newest,
    xor_hex_hashes,
)

CONTENT_HASHES = f"""
{compare_exports("side = 'src'")}
SELECT rel_path, shard, src_hash AS content_hash FROM placed"""

VERIFY_SHARDS = f"""
{compare_exports(IN_PARCELS)}
SELECT shard, src_count, dst_count, src_sum AS src_hash, dst_sum AS dst_hash, mismatch
FROM shards"""

VERIFY_DIFF = f"""
{compare_exports(IN_PARCELS)}
SELECT rel_path, shard, kind, src_hash, dst_hash
FROM placed JOIN shards USING (shard) WHERE mismatch AND kind IS NOT NULL"""

VERIFY_LISTED_SHARDS = f"""
{compare_exports(IN_PARCELS)}
SELECT rel_path, shard, kind FROM placed
WHERE kind IS NOT NULL AND shard IN (1, 23, 45, 8, 16, 52, 67, 70, 88, 99)"""

VERIFY_REPORT = f"""
{compare_exports(IN_PARCELS)}
SELECT 1 AS section_no, unnest([
    printf('* Total Source Documents Examined      : %,d', coalesce(sum(src_count), 0)::BIGINT),
    printf('* Total Destination Documents Examined : %,d', coalesce(sum(dst_count), 0)::BIGINT),
    printf('* Total Mismatching Shards             : %,d', count(*) FILTER (mismatch))
]) AS line_text
FROM shards
UNION ALL
SELECT 2, printf('  - Shard %02d: SrcCount=%-8d DstCount=%-8d Mismatch=%s',
                 shard, src_count, dst_count, mismatch::VARCHAR)
FROM shards
UNION ALL
SELECT 3, kind || ': ' || rel_path || ' | ' || CASE kind
    WHEN 'MISSING' THEN 'SrcHash=' || src_hash WHEN 'EXTRA' THEN 'DestHash=' || dst_hash
    ELSE 'Fields differ' END
FROM placed JOIN shards USING (shard) WHERE mismatch AND kind IS NOT NULL"""

VERIFY_ALL_COLLECTIONS = f"""
{compare_exports(NOT_JOURNAL)}
SELECT collection_id, sum(src_count)::BIGINT AS src_docs, sum(dst_count)::BIGINT AS dst_docs,
       count(*)::INT AS shards, (count(*) FILTER (mismatch))::INT AS mismatching_shards,
       NOT bool_or(mismatch) AS passed
FROM shards GROUP BY collection_id"""

_READ_TIME = "TIMESTAMPTZ '2026-03-10 10:25:00Z'"

VERIFY_AT_READ_TIME = f"""
WITH RECURSIVE {VERSIONS},
made AS (FROM versions WHERE {IN_PARCELS} AND t <= {_READ_TIME}),
arrived AS (
    FROM made WHERE received_at <= {_READ_TIME}
     AND if(origin = 'live', t > {SYNC_START}, NOT contains(rel_path, '_ShadowJournal'))),
docs AS (
    SELECT 'src' AS side, * FROM {newest("made")} WHERE NOT deleted
    UNION ALL SELECT 'dst', * FROM {newest("arrived")} WHERE NOT deleted),
{FIELDS}, {PAIRS}
SELECT rel_path, kind, max(t) FILTER (side = 'src') AS src_time,
       max(t) FILTER (side = 'dst') AS dst_time
FROM pairs JOIN docs USING (rel_path) WHERE kind IS NOT NULL GROUP BY ALL"""

CHECKSUM_BLIND_SPOTS = f"""
{compare_exports(IN_PARCELS)}
SELECT rel_path, shard, kind, if(src_hash = dst_hash, 'same_hash', 'cancelled') AS cause
FROM placed JOIN shards USING (shard) WHERE NOT mismatch AND kind IS NOT NULL"""

CHECKSUM_DRILLDOWN = f"""
{compare_exports(IN_PARCELS)},
mismatching AS (
    SELECT level::INT AS level, h % (10 ** (level + 1))::BIGINT AS bucket,
           count(src_hash) AS src_count, count(dst_hash) AS dst_count,
           level < 8 AND greatest(src_count, dst_count) > 2 AS is_split
    FROM (SELECT *, unnest(range(1, 9)) AS level FROM placed) GROUP BY level, bucket
    HAVING src_count <> dst_count OR {xor_hex_hashes("src_hash")} <> {xor_hex_hashes("dst_hash")}),
examined AS (
    FROM mismatching WHERE level = 1
    UNION ALL
    SELECT m.* FROM examined e JOIN mismatching m
      ON m.level = e.level + 1 AND m.bucket % (10 ** m.level)::BIGINT = e.bucket
    WHERE e.is_split)
SELECT level, bucket, src_count, dst_count FROM examined WHERE NOT is_split"""

FULL_DIFF = f"""
{compare_exports(NOT_JOURNAL)}
SELECT rel_path, collection_id, kind FROM pairs WHERE kind IS NOT NULL"""

FIELD_DIFF = f"""
WITH RECURSIVE {EXPORTS}, docs AS (FROM exported), {FIELDS},
whole AS (
    SELECT f.side, f.rel_path, f.field_path, f.parent, f.kind,
           (f.bytes, list((e.place, e.bytes) ORDER BY e.place)) AS content
    FROM (FROM items WHERE field_path IS NOT NULL) f
    LEFT JOIN (FROM items WHERE field_path IS NULL) e
      ON f.kind = 'array' AND e.side = f.side AND e.rel_path = f.rel_path
     AND e.place[:len(f.place)] = f.place
    GROUP BY f.side, f.rel_path, f.field_path, f.parent, f.kind, f.bytes),
facing AS (
    SELECT rel_path, field_path, parent, s.kind AS src_kind, d.kind AS dst_kind,
           s.content IS DISTINCT FROM d.content AS differs
    FROM (FROM whole WHERE side = 'src') s FULL JOIN (FROM whole WHERE side = 'dst') d
    USING (rel_path, field_path, parent))
SELECT f.rel_path, f.field_path, f.src_kind, f.dst_kind
FROM facing f JOIN facing p ON p.rel_path = f.rel_path AND p.field_path = f.parent
WHERE f.differs AND p.src_kind = 'map' AND p.dst_kind = 'map'"""

DIFF_EVIDENCE = f"""
{compare_exports(NOT_JOURNAL)}, {FEED}, {SCAN},
due AS (FROM synced WHERE t <= {EXPORTED_AT}),
known AS (
    SELECT p.rel_path, kind,
           (SELECT update_time FROM docs WHERE side = 'src' AND rel_path = p.rel_path) AS src_time,
           EXISTS (FROM scanned WHERE rel_path = p.rel_path) AS scanned,
           (SELECT hwm FROM dest_journal WHERE journal_key = {journal_key("p.rel_path")}) AS hwm,
           (SELECT max(t) FROM due
            WHERE rel_path = p.rel_path AND received_at <= {EXPORTED_AT}) AS last_delivered
    FROM pairs p WHERE kind IS NOT NULL)
SELECT *, EXISTS (FROM due WHERE rel_path = k.rel_path AND received_at > {EXPORTED_AT}
                             AND (last_delivered IS NULL OR last_delivered < t)) AS in_flight
FROM known k"""

JOURNAL_AUDIT = f"""
WITH {EXPORTS},
keyed AS (
    SELECT {journal_key("rel_path")} AS journal_key, rel_path
    FROM exported WHERE side = 'dst' AND {NOT_JOURNAL})
SELECT journal_key,
       CASE WHEN j.journal_key IS NULL THEN 'no_entry' WHEN hwm IS NULL THEN 'no_mark'
            WHEN hwm > {EXPORTED_AT} THEN 'future_mark' WHEN rel_path IS NULL THEN 'no_document'
       END AS finding,
       rel_path, hwm
FROM keyed FULL JOIN dest_journal j USING (journal_key) WHERE finding IS NOT NULL"""
