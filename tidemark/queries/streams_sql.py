"""DuckDB reference SQL for the queries in `tidemark.queries.streams`."""

from tidemark.queries.monitoring_sql import LIVE_THROUGHPUT_SLIDING, PROBES
from tidemark.queries.shared_sql import (
    FEED,
    FIELDS,
    IN_PARCELS,
    LOG,
    OUTCOMES,
    PATHS,
    POINTS,
    SCAN,
    SYNC_START,
    floor_time,
    lag_ms,
    newest,
    with_replay_outcomes,
    xor_hex_hashes,
)

MONITORED_MIGRATION = f"""
WITH {FEED}, {SCAN},
changes AS (
    FROM synced UNION ALL BY NAME FROM responses WHERE NOT contains(rel_path, '_ShadowJournal')),
logged AS (
    SELECT origin = 'live' AS live, received_at, op IN ('WRITE', 'DELETE') AS applied,
           {lag_ms("received_at", "t")} AS lag
    FROM {with_replay_outcomes("changes", arrival="received_at, origin DESC, seq")}
    UNION ALL
    SELECT true, received_at, false, NULL FROM change_events WHERE event_time <= {SYNC_START}),
followed AS (
    SELECT *, lead(epoch_us(received_at)) OVER (PARTITION BY live ORDER BY received_at)
                  - epoch_us(received_at) AS pause
    FROM logged),
minutes AS (
    SELECT {floor_time("received_at", 60)} AS minute_start,
           count(*) FILTER (live AND applied) AS live_applied,
           count(*) FILTER (live AND NOT applied) AS live_skipped,
           count(*) FILTER (NOT live AND applied) AS backfill_applied,
           count(*) FILTER (NOT live AND NOT applied) AS backfill_skipped,
           avg(lag) FILTER (live AND applied AND lag >= 0) AS mean_lag_ms,
           bool_or(live AND coalesce(pause > 120000000, true)) AS goes_quiet
    FROM followed GROUP BY ALL)
SELECT * REPLACE ((sum(backfill_applied) OVER so_far)::BIGINT AS backfill_applied,
                  (sum(backfill_skipped) OVER so_far)::BIGINT AS backfill_skipped)
FROM minutes WINDOW so_far AS (ORDER BY minute_start)"""

STREAM_OPERATION_COUNTS = f"""
WITH {OUTCOMES}
SELECT {floor_time("received_at", 60)} AS minute_start, op, count(*) AS n,
       (sum(lag) FILTER (op IN ('WRITE', 'DELETE')))::BIGINT AS lag_sum_ms
FROM outcomes GROUP BY ALL"""

STREAM_SHARD_CHECKSUMS = f"""
WITH RECURSIVE {FEED},
docs AS (SELECT 'dst' AS side, * FROM {newest("synced")} WHERE {IN_PARCELS} AND NOT deleted),
{FIELDS}, {PATHS}
SELECT shard, count(*) AS doc_count, {xor_hex_hashes("hash")} AS checksum
FROM hashed JOIN paths USING (rel_path) GROUP BY shard"""

STREAM_LIVE_THROUGHPUT = f"""
WITH {LOG}
SELECT {floor_time("logged_at", 60)} AS minute_start, op, count(*) AS n, count(*) / 60 AS per_second
FROM live_ops GROUP BY ALL"""

STREAM_THROUGHPUT_SLIDING = LIVE_THROUGHPUT_SLIDING

STREAM_MEAN_LAG = f"""
WITH {LOG}
SELECT {floor_time("logged_at", 60)} AS minute_start, count(lag_ms) AS n,
       count(*) - count(lag_ms) AS unmatched, avg(lag_ms) AS mean_ms, max(lag_ms) AS max_ms
FROM metric_lines WHERE metric = 'lag_ms' GROUP BY ALL"""

STREAM_BACKFILL_PROGRESS = f"""
WITH {POINTS}
SELECT minute_start, job_name, metric_type, count(*) AS series_count, sum(mean) AS documents
FROM (SELECT {floor_time("point_time", 60)} AS minute_start, job_name, metric_type, series_id,
             avg(point_value) AS mean
      FROM counters GROUP BY ALL)
GROUP BY ALL"""

STREAM_PROBE_FIRST_SEEN = f"WITH {PROBES} SELECT * FROM probes"

STREAM_QUIET_PERIODS = f"""
WITH {LOG}
SELECT logged_at AS last_seen, lead(logged_at) OVER (ORDER BY logged_at) AS next_seen,
       epoch_us(next_seen) - epoch_us(logged_at) AS gap_us
FROM (SELECT DISTINCT logged_at FROM live_ops) QUALIFY coalesce(gap_us > 120000000, true)"""
