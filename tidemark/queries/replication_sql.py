"""DuckDB reference SQL for the queries in `tidemark.queries.replication`."""

from tidemark.queries.shared_sql import (
    DEST_PREFIX,
    EPOCH,
    EXPORTED_AT,
    EXPORTS,
    FEED,
    FIELDS,
    IN_PARCELS,
    LOG,
    NOT_JOURNAL,
    PAIRS,
    SCAN,
    SYNC_START,
    compare_exports,
    floor_units,
    journal_key,
    newest,
    rel_path,
    with_replay_outcomes,
)


def _merge_into_existing_sql(changes: str) -> str:
    return f"""{EXPORTS},
applied AS (
    SELECT w.* FROM {newest(changes)} w
    LEFT JOIN dest_journal j ON j.journal_key = {journal_key("w.rel_path")}
    WHERE j.hwm IS NULL OR w.t > j.hwm),
afterwards AS (
    SELECT {DEST_PREFIX} || rel_path AS doc_name, fields_json, t AS hwm, true AS rewritten
    FROM applied WHERE NOT deleted
    UNION ALL
    SELECT doc_name, fields_json, j.hwm, false
    FROM (FROM exported ANTI JOIN applied USING (rel_path) WHERE side = 'dst') d
    LEFT JOIN dest_journal j ON j.journal_key = {journal_key("d.rel_path")})"""


BACKFILL_DATABASE = f"""
WITH {SCAN}
SELECT {DEST_PREFIX} || rel_path AS doc_name, fields_json,
       {journal_key("rel_path")} AS journal_key, t AS hwm
FROM {newest("backfilled")}"""

BACKFILL_RERUN = f"""
WITH {SCAN}, {_merge_into_existing_sql("backfilled")}
SELECT doc_name, fields_json, rewritten FROM afterwards"""

RESUMABLE_BACKFILL = f"""
WITH {SCAN},
judged AS (
    SELECT range_id, response_id IN (SELECT seq FROM {newest("backfilled")}) AS is_last,
           CASE WHEN doc.doc_name IS NULL THEN 'idle'
                WHEN contains(doc.doc_name, '_ShadowJournal') THEN 'filtered'
                WHEN op IS NULL THEN 'quarantined'
                WHEN op = 'WRITE' THEN 'written' ELSE 'skipped' END AS outcome
    FROM scan_responses LEFT JOIN {with_replay_outcomes("responses")} ON seq = response_id)
SELECT range_id, count(*) AS responses, count(*) FILTER (outcome = 'idle') AS idle,
       count(*) FILTER (outcome = 'filtered') AS filtered,
       count(*) FILTER (outcome = 'quarantined') AS quarantined,
       count(*) FILTER (outcome = 'written') AS written,
       count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (is_last) AS documents
FROM judged GROUP BY range_id"""

COPY_ALL_COLLECTIONS = f"""
WITH {EXPORTS}
SELECT {DEST_PREFIX} || rel_path AS doc_name, collection_id, fields_json, update_time AS hwm
FROM exported
WHERE side = 'src' AND update_time > {EPOCH}
  AND NOT list_contains(string_split(rel_path, '/'), '_ShadowJournal')"""

COPY_ROOT_COLLECTIONS = f"""
WITH {EXPORTS}, docs AS (FROM exported WHERE side = 'src')
SELECT {DEST_PREFIX} || rel_path AS doc_name, fields_json, update_time AS hwm
FROM docs
WHERE collection_id IN (SELECT split_part(rel_path, '/', 1) FROM docs)
  AND NOT contains(doc_name, '_ShadowJournal') AND update_time > {EPOCH}"""

LIVE_SYNC = f"""
WITH {FEED}
SELECT {DEST_PREFIX} || rel_path AS doc_name, deleted, fields_json, t AS hwm
FROM {newest("synced")}"""

LIVE_SYNC_RESUME = f"""
WITH {FEED}, {_merge_into_existing_sql("synced")}
SELECT doc_name, fields_json, hwm FROM afterwards"""

LIVE_SYNC_RESTART = f"""
WITH {FEED}, judged AS (SELECT *, op IN ('WRITE', 'DELETE') AS took FROM {with_replay_outcomes("synced")})
SELECT rel_path, max(t) AS hwm, max(seq) FILTER (took) AS delivery_id,
       arg_max(deleted, seq) FILTER (took) AS deleted,
       count(*) FILTER (took) AS applied, count(*) FILTER (NOT took) AS skipped
FROM judged GROUP BY rel_path"""

MIGRATION_RUN = f"""
WITH {FEED}, {SCAN}, changes AS (FROM synced UNION ALL BY NAME FROM backfilled)
SELECT {DEST_PREFIX} || rel_path AS doc_name, fields_json, t AS hwm, origin
FROM {newest("changes")} WHERE NOT deleted"""

MIGRATION_QUARANTINE = f"""
WITH {FEED}
SELECT 'live' AS origin, delivery_id AS record_id,
       if(event_time IS NULL, 'no_time', 'bad_name') AS reason
FROM deliveries
WHERE event_time IS NULL OR (event_time > {SYNC_START} AND NOT contains(doc_name, '/documents/'))
UNION ALL
SELECT 'backfill', response_id, 'bad_name' FROM scan_responses
WHERE NOT contains(doc.doc_name, '/documents/') AND NOT contains(doc.doc_name, '_ShadowJournal')"""

DECODE_CHANGES = f"""
WITH {FEED}
SELECT d.delivery_id,
       CASE WHEN d.event_time IS NULL THEN 'no_time' WHEN d.payload IS NULL THEN 'no_payload'
            WHEN d.doc_name IS NULL THEN 'empty' WHEN m.seq IS NULL THEN 'bad_name'
            WHEN m.deleted THEN 'delete' ELSE 'write' END AS status,
       {DEST_PREFIX} || m.rel_path AS dest_name, m.collection_id, m.t AS commit_time, m.fields_json
FROM deliveries d LEFT JOIN mutations m ON m.seq = d.delivery_id"""


def _json_string(path: str) -> str:
    return (
        f"CASE WHEN json_type(event, '{path}') = 'VARCHAR' THEN event ->> '{path}' END"
    )


_TIME_PATTERN = (
    r"^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?"
    r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$"
)

_EVENT_LINES = f"""
objects AS (
    SELECT line_id, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text END AS event
    FROM event_lines),
members AS (
    SELECT line_id, event, event ->> '$.time' AS time_text, {_json_string("$.id")} AS event_id,
           nullif({_json_string("$.data.value.name")}, '') AS written,
           coalesce(written, nullif({_json_string("$.data.oldValue.name")}, '')) AS doc_name,
           regexp_extract(time_text, '{_TIME_PATTERN}',
                          ['clock', 'decimals', 'sign', 'hours', 'minutes']) AS p
    FROM objects),
lines AS (
    SELECT *, {rel_path("doc_name")} AS rel_path,
           epoch(try_cast(p.clock AS TIMESTAMP))::BIGINT - if(p.sign = '-', -60, 60)
               * coalesce(try_cast(p.hours AS INT) * 60 + try_cast(p.minutes AS INT), 0) AS seconds,
           rpad(coalesce(p.decimals, ''), 9, '0')::INT AS nanos,
           CASE WHEN event IS NULL THEN 'unreadable' WHEN time_text IS NULL THEN 'no_time'
                WHEN seconds IS NULL THEN 'bad_time' WHEN doc_name IS NULL THEN 'empty'
                WHEN NOT contains(doc_name, '/documents/') THEN 'bad_name'
                WHEN written IS NULL THEN 'delete' ELSE 'write' END AS status
    FROM members),
usable AS (FROM lines WHERE status IN ('write', 'delete'))"""

EVENT_FILES_INGEST = f"""
WITH {_EVENT_LINES}
SELECT line_id, l.status, u.event_id, u.rel_path, u.seconds AS epoch_seconds, u.nanos
FROM lines l LEFT JOIN usable u USING (line_id)"""

EVENT_FILES_SYNC = f"""
WITH {_EVENT_LINES}
SELECT rel_path, status = 'delete' AS deleted, seconds AS hwm_seconds, nanos AS hwm_nanos, line_id
FROM usable WHERE (seconds, nanos) > (epoch({SYNC_START})::BIGINT, 0)
QUALIFY row_number() OVER (PARTITION BY rel_path ORDER BY seconds DESC, nanos DESC, line_id) = 1"""

EVENT_FOLDER_LEDGER = f"""
WITH {_EVENT_LINES},
placed AS (
    SELECT line_id, file_name, min(line_id) OVER (PARTITION BY file_name) AS first_line
    FROM event_lines),
changes AS (
    SELECT line_id, status, rel_path, seconds::HUGEINT * 1000000000 + nanos AS t,
           coalesce(t > max(t) OVER (PARTITION BY rel_path ORDER BY first_line DESC, line_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    true) AS applied,
           applied AND t = max(t) OVER (PARTITION BY rel_path) AS is_last
    FROM usable JOIN placed USING (line_id)
    WHERE (seconds, nanos) > (epoch({SYNC_START})::BIGINT, 0))
SELECT file_name, count(*) AS lines, count(*) FILTER (applied AND status = 'write') AS writes,
       count(*) FILTER (applied AND status = 'delete') AS deletes,
       count(*) FILTER (NOT applied) AS stale, count(*) FILTER (applied IS NULL) AS unused,
       count(*) FILTER (is_last AND status = 'write') AS documents
FROM placed LEFT JOIN changes USING (line_id) GROUP BY file_name"""

_REQUESTS = r"""
bodies AS (
    SELECT request_id, received_at,
           nullif(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS body
    FROM op_requests),
lines AS (
    SELECT request_id, received_at, line_no, string_split(rtrim(line, '='), '=') AS pieces,
           CASE WHEN len(pieces) <> 2 THEN 'bad_format'
                WHEN pieces[2] NOT IN ('insert', 'update', 'delete') THEN 'bad_operation'
           END AS fault
    FROM (SELECT *, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
          FROM (SELECT *, string_split_regex(body, '\r\n|\r|\n') AS texts FROM bodies))),
faults AS (
    SELECT request_id, min(line_no)::INT AS bad_line_no, arg_min(fault, line_no) AS fault
    FROM lines WHERE fault IS NOT NULL GROUP BY request_id),
accepted AS (FROM lines ANTI JOIN faults USING (request_id))"""

OP_REQUESTS_VALIDATE = f"""
WITH {_REQUESTS}
SELECT request_id, if(body IS NULL, 'empty', coalesce(f.fault, 'accepted')) AS status, bad_line_no,
       (count(*) FILTER (pieces[2] = 'insert'))::INT AS inserts,
       (count(*) FILTER (pieces[2] = 'update'))::INT AS updates,
       (count(*) FILTER (pieces[2] = 'delete'))::INT AS deletes
FROM bodies LEFT JOIN faults f USING (request_id) LEFT JOIN accepted USING (request_id)
GROUP BY ALL"""

OP_REQUESTS_LOAD = f"""
WITH {_REQUESTS}
SELECT pieces[1] AS doc_id, request_id, {floor_units("received_at", 1000)} AS written_ms
FROM accepted
QUALIFY row_number() OVER (PARTITION BY pieces[1]
                           ORDER BY received_at DESC, request_id DESC, line_no DESC) = 1
    AND pieces[2] <> 'delete'"""

TYPED_TABLE_SYNC = """
SELECT user_id, ts AS hwm, deleted, if(deleted, NULL, event_type) AS event_type,
       if(deleted, NULL, value) AS value, if(deleted, NULL, props) AS props
FROM (
    SELECT *, event_type IS NOT DISTINCT FROM 'error' AS deleted
    FROM events WHERE user_id IS NOT NULL AND ts > TIMESTAMP '1970-01-01'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id,
                               event_type NULLS FIRST, value NULLS FIRST, props NULLS FIRST) = 1)"""

REPAIR_DESTINATION = f"""
{compare_exports(NOT_JOURNAL)}
SELECT {DEST_PREFIX} || rel_path AS doc_name,
       CASE kind WHEN 'MISSING' THEN 'create' WHEN 'EXTRA' THEN 'delete' ELSE 'overwrite'
       END AS action,
       fields_json, update_time AS source_time
FROM pairs LEFT JOIN (FROM docs WHERE side = 'src') USING (rel_path) WHERE kind IS NOT NULL"""

REPAIR_LIVE_DESTINATION = f"""
WITH RECURSIVE {FEED}, later AS (FROM synced WHERE received_at > {EXPORTED_AT}),
{_merge_into_existing_sql("later")},
docs AS (
    FROM (SELECT side, rel_path, fields_json, update_time FROM exported WHERE side = 'src'
          UNION ALL SELECT 'dst', {rel_path("doc_name")}, fields_json, NULL FROM afterwards)
    WHERE split_part(rel_path, '/', -2) <> '_ShadowJournal'),
{FIELDS}, {PAIRS},
planned AS (
    SELECT p.rel_path, coalesce(a.t, j.hwm) AS mark,
           CASE WHEN mark > {EXPORTED_AT} THEN 'keep' WHEN kind = 'MISSING' THEN 'create'
                WHEN kind = 'EXTRA' THEN 'delete' ELSE 'overwrite' END AS action
    FROM pairs p LEFT JOIN applied a ON a.rel_path = p.rel_path
    LEFT JOIN dest_journal j ON j.journal_key = {journal_key("p.rel_path")}
    WHERE kind IS NOT NULL)
SELECT {DEST_PREFIX} || rel_path AS doc_name, action,
       CASE WHEN action <> 'keep' THEN fields_json END AS fields_json,
       CASE action WHEN 'keep' THEN mark WHEN 'delete' THEN {EXPORTED_AT}
                   ELSE greatest(mark, update_time) END AS hwm
FROM planned LEFT JOIN (FROM docs WHERE side = 'src') USING (rel_path)"""

MIGRATE_AND_VERIFY = f"""
WITH RECURSIVE {FEED}, {SCAN}, {EXPORTS},
arrived AS (FROM (FROM synced UNION ALL BY NAME FROM scanned) WHERE received_at <= {EXPORTED_AT}),
docs AS (
    FROM (SELECT side, rel_path, fields_json FROM exported WHERE side = 'src'
          UNION ALL SELECT 'dst', rel_path, fields_json FROM {newest("arrived")} WHERE NOT deleted)
    WHERE NOT contains(rel_path, '_ShadowJournal')),
{FIELDS}, {PAIRS}
SELECT collection_id, count(src_hash) AS src_docs, count(dst_hash) AS dst_docs,
       count(*) FILTER (kind = 'MISSING') AS missing, count(*) FILTER (kind = 'EXTRA') AS extra,
       count(*) FILTER (kind = 'MISMATCH') AS mismatched
FROM pairs GROUP BY collection_id"""

FINALIZE_CUTOVER = f"""
{compare_exports("collection_id IN ('parcels', 'depots')")}, {LOG},
checks AS (
    SELECT collection_id,
           (SELECT count(*) FROM live_ops WHERE logged_at > {EXPORTED_AT} - INTERVAL 2 MINUTE
                                            AND logged_at <= {EXPORTED_AT}) AS recent_ops,
           coalesce(sum(src_count), 0)::BIGINT AS src_docs,
           coalesce(sum(dst_count), 0)::BIGINT AS dst_docs,
           (count(*) FILTER (mismatch))::INT AS mismatching_shards
    FROM (SELECT unnest(['parcels', 'depots']) AS collection_id)
    LEFT JOIN shards USING (collection_id) GROUP BY collection_id)
SELECT *, recent_ops = 0 AND mismatching_shards = 0 AS finished,
       if(finished, 0, (SELECT count(*) FROM dest_journal)) AS journal_entries
FROM checks"""

CLEANUP_JOURNAL = (
    "SELECT * FROM dest_docs WHERE split_part(doc_name, '/', -2) <> '_ShadowJournal'"
)

COLLECTION_TO_TABLE = f"""
WITH RECURSIVE {EXPORTS}, docs AS (FROM exported WHERE side = 'dst' AND {IN_PARCELS}), {FIELDS},
declared(field_path, label, wanted) AS (VALUES
    ('/owner', 'owner', 'reference'), ('/state', 'state', 'string'),
    ('/courier', 'courier', 'string'), ('/grams', 'grams', 'integer'), ('/fee', 'fee', 'double'),
    ('/seenAt', 'seen_at', 'timestamp'), ('/volume/depth', 'volume_depth', 'integer')),
cells AS (
    SELECT *, CASE WHEN kind = wanted THEN body END AS fit
    FROM items LEFT JOIN declared USING (field_path))
SELECT rel_path, max(fit) FILTER (label = 'owner') AS owner,
       max(fit) FILTER (label = 'state') AS state, max(fit) FILTER (label = 'courier') AS courier,
       (max(fit) FILTER (label = 'grams'))::BIGINT AS grams,
       (max(fit) FILTER (label = 'fee'))::DOUBLE AS fee,
       (max(rtrim(fit, 'Z')[:26] || 'Z') FILTER (label = 'seen_at'))::TIMESTAMPTZ AS seen_at,
       (max(fit) FILTER (label = 'volume_depth'))::BIGINT AS volume_depth,
       coalesce(list(label ORDER BY label) FILTER (kind NOT IN (wanted, 'null', 'unset')),
                []) AS misfits,
       coalesce(list(name ORDER BY name) FILTER (
                    len(place) = 1 AND label IS NULL AND name <> 'volume'), []) AS undeclared
FROM cells GROUP BY rel_path"""
