"""DuckDB reference SQL for the queries in `tidemark.queries.feed`."""

from tidemark.queries.shared_sql import (
    EPOCH,
    FEED,
    OUTCOMES,
    SCAN,
    SYNC_START,
    VERSIONS,
    floor_time,
    journal_key,
    lag_ms,
    newest,
    with_replay_outcomes,
)

SYNC_START_GATE = """
WITH settings AS (
    SELECT setting, coalesce(try_cast(setting AS TIMESTAMPTZ), 'infinity') AS start
    FROM (SELECT unnest(['unset', '2026-03-10T08:10:00Z', '2026-03-10T11:00:00+02:00']) AS setting))
SELECT setting,
       (SELECT count(*) FROM change_events WHERE event_time > start) AS passed,
       (SELECT count(*) FROM change_events WHERE event_time <= start) AS discarded,
       (SELECT count(*) FROM change_events WHERE event_time IS NULL) AS failed,
       (SELECT min(event_time) FROM change_events WHERE event_time > start) AS first_passed
FROM settings"""

CUTOVER_GUARD = f"""
WITH {VERSIONS},
candidates AS (
    SELECT ('2026-03-10 ' || unnest(['08:10', '08:11', '08:30', '09:30']) || ':00Z')::TIMESTAMPTZ
           AS sync_start),
latest AS (
    SELECT max(t) FILTER (origin = 'live') AS changed, max(t) FILTER (origin = 'backfill') AS seen
    FROM versions GROUP BY rel_path)
SELECT sync_start, count(range_id) AS early_responses, count(DISTINCT range_id) AS early_ranges,
       early_responses = 0 AS safe,
       (SELECT count(*) FROM latest WHERE changed > seen AND changed <= sync_start)
           AS stale_documents
FROM candidates LEFT JOIN scan_responses ON read_time < sync_start + INTERVAL 2 MINUTE
GROUP BY sync_start"""

JOURNAL_LOOKUP = f"""
WITH {FEED}, keyed AS (SELECT seq, t, {journal_key("rel_path")} AS journal_key FROM mutations)
SELECT seq AS delivery_id, k.journal_key, j.journal_key IS NOT NULL AS in_journal,
       hwm AS stored_hwm, t > coalesce(hwm, {EPOCH}) AS is_newer
FROM keyed k LEFT JOIN dest_journal j ON j.journal_key = k.journal_key"""

CLASSIFY_DELIVERIES = f"""
WITH {OUTCOMES} SELECT seq AS delivery_id, op, rel_path, prior_hwm FROM outcomes"""

OPERATION_COUNTS = f"""
WITH {FEED}, {SCAN},
changes AS (
    FROM synced UNION ALL BY NAME FROM responses WHERE NOT contains(rel_path, '_ShadowJournal')),
outcomes AS (
    SELECT origin AS source, op, seq FROM {with_replay_outcomes("changes", "received_at, origin DESC, seq")}
    UNION ALL
    SELECT 'live', 'NOOP_TIMEDELAY', delivery_id FROM change_events
    WHERE event_time <= {SYNC_START}),
combinations AS (
    SELECT source, unnest(['WRITE', 'DELETE', 'NOOP_WRITE', 'NOOP_DELETE', 'NOOP_TIMEDELAY']) AS op
    FROM (SELECT unnest(['live', 'backfill']) AS source))
SELECT source, op, count(seq) AS n
FROM combinations LEFT JOIN outcomes USING (source, op) GROUP BY ALL"""

APPLY_LAG_DISTRIBUTION = f"""
WITH {FEED}, {SCAN},
changes AS (
    SELECT *, {lag_ms("received_at", "t")} AS lag
    FROM (FROM synced UNION ALL BY NAME FROM backfilled))
SELECT origin AS source, if(op LIKE 'NOOP%', 'potential_lag_ms', 'lag_ms') AS measure,
       count(*) AS n, sum(lag)::DECIMAL(38, 0) AS sum_ms, min(lag) AS min_ms, max(lag) AS max_ms
FROM {with_replay_outcomes("changes", key="origin, rel_path")} GROUP BY ALL"""

EMIT_METRIC_LINES = f"""
WITH {OUTCOMES}
SELECT seq AS delivery_id, 'MIGRATION_METRIC: doc_count source=live op=' || op AS message,
       received_at AS logged_at
FROM outcomes
UNION ALL
SELECT seq, 'MIGRATION_METRIC: lag_ms source=live lag=' || lag, received_at
FROM outcomes WHERE op IN ('WRITE', 'DELETE')"""

TOMBSTONES = f"""
WITH {FEED}, {SCAN}
SELECT w.rel_path, w.t AS deleted_at,
       (SELECT count(*) FROM synced
        WHERE rel_path = w.rel_path AND NOT deleted AND seq > w.seq) AS blocked_live,
       (SELECT count(*) FROM scanned WHERE rel_path = w.rel_path AND t <= w.t) AS blocked_backfill
FROM {newest("synced")} w WHERE w.deleted"""

BACKFILL_LIVE_RACES = f"""
WITH {FEED}, {SCAN}
SELECT s.seq AS response_id, s.rel_path, s.t AS scan_time, m.t AS live_time,
       CASE WHEN s.t > m.t THEN 'scan_newer' WHEN s.t = m.t THEN 'same_version'
            WHEN m.deleted THEN 'revival_blocked' ELSE 'overwrite_blocked' END AS outcome
FROM backfilled s JOIN synced m ON m.rel_path = s.rel_path AND m.received_at <= s.received_at
QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY m.t DESC, m.seq) = 1"""

SNAPSHOT_AS_OF = f"""
WITH {VERSIONS}, visible AS (FROM versions WHERE t <= TIMESTAMPTZ '2026-03-10 10:00:00Z')
SELECT rel_path, fields_json, t AS version_time FROM {newest("visible")} WHERE NOT deleted"""

COMPACT_CHANGES = f"""
WITH {FEED}
SELECT {floor_time("received_at", 3600)} AS hour_start, rel_path, seq AS delivery_id,
       t AS event_time, deleted, fields_json,
       count(*) OVER (PARTITION BY hour_start, rel_path) - 1 AS dropped
FROM synced
QUALIFY row_number() OVER (PARTITION BY hour_start, rel_path ORDER BY t DESC, seq) = 1"""

DOCUMENT_HISTORY = f"""
WITH {FEED},
kept AS (FROM mutations QUALIFY row_number() OVER (PARTITION BY rel_path, t ORDER BY seq) = 1)
SELECT rel_path, t AS valid_from, lead(t) OVER life AS valid_to,
       lead(if(deleted, 'delete', 'write')) OVER life AS ended_by,
       count(*) FILTER (NOT deleted) OVER life AS version_no, fields_json
FROM kept WINDOW life AS (PARTITION BY rel_path ORDER BY t) QUALIFY NOT deleted"""

LOST_EVENTS = f"""
WITH {FEED}
SELECT rel_path, previous AS lost_time, min(seq) AS noticed_by,
       arg_min(received_at, seq) AS noticed_at
FROM mutations m
WHERE previous > {SYNC_START}
  AND NOT EXISTS (FROM mutations WHERE rel_path = m.rel_path AND t = m.previous)
GROUP BY ALL"""

DELIVERY_DISORDER = f"""
WITH {FEED},
judged AS (
    SELECT *, seq > min(seq) OVER (PARTITION BY event_id) AS again,
           NOT again AND prior_hwm > t AS behind
    FROM {with_replay_outcomes("mutations")})
SELECT split_part(rel_path, '/', 1) AS root, count(*) AS deliveries,
       count(DISTINCT rel_path) AS documents, count(*) FILTER (again) AS redeliveries,
       count(*) FILTER (behind) AS overtaken,
       max(epoch_us(prior_hwm) - epoch_us(t)) FILTER (behind) AS max_behind_us
FROM judged GROUP BY root"""

HOT_DOCUMENTS = f"""
WITH {FEED},
seconds AS (
    SELECT rel_path, count(DISTINCT t) AS made, count(*) AS delivered
    FROM mutations GROUP BY rel_path, {floor_time("t", 1)})
SELECT rel_path, (row_number() OVER (ORDER BY sum(made) DESC, rel_path))::INT AS place,
       sum(made)::BIGINT AS commits, sum(delivered)::BIGINT AS deliveries,
       max(made) AS peak_per_second, sum(made) / sum(sum(made)) OVER () AS share
FROM seconds GROUP BY rel_path QUALIFY place <= 100"""

REPLICATION_BACKLOG = f"""
WITH {FEED}, commits AS (SELECT rel_path, t, min(received_at) AS arrival FROM synced GROUP BY ALL)
SELECT check_time, count(t) AS pending, count(DISTINCT rel_path) AS documents,
       min(t) AS oldest_commit
FROM generate_series(TIMESTAMPTZ '2026-03-10 08:00:00Z', TIMESTAMPTZ '2026-03-10 16:00:00Z',
                     INTERVAL 1 MINUTE) checks(check_time)
LEFT JOIN commits ON t <= check_time AND arrival > check_time
GROUP BY check_time"""
