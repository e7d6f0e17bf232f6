"""DuckDB reference SQL for the queries in `tidemark.queries.monitoring`."""

from tidemark.queries.shared_sql import LOG, POINTS, floor_time, lag_ms

_MINUTE = floor_time("logged_at", 60)

# Expects a sorted list column named `lags`.
_PERCENTILE_COLUMNS = """
       coalesce(len(lags), 0) AS n, lags[n // 2 + 1] AS p50, lags[n * 9 // 10 + 1] AS p90,
       lags[n * 99 // 100 + 1] AS p99, lags[n] AS p100"""
_SORTED_LAGS = "list(lag_ms ORDER BY lag_ms) FILTER (lag_ms IS NOT NULL)"

PROBES = f"""
probes AS (
    SELECT cycle_id, probe_id, polled_at AS first_seen,
           {lag_ms("update_time", "written_at")} AS lag_ms
    FROM probe_polls
    QUALIFY row_number() OVER (PARTITION BY cycle_id, probe_id ORDER BY polled_at) = 1)"""


def _database_rates_sql(interval_seconds: int) -> str:
    return f"""
SELECT {floor_time("point_time", interval_seconds)} AS interval_start,
       coalesce(database_id, '') AS database_id,
       sum(point_value) FILTER (metric_type = 'write_ops_count') / {interval_seconds} AS write_rate,
       sum(point_value) FILTER (metric_type = 'delete_ops_count') / {interval_seconds} AS delete_rate,
       coalesce(write_rate, delete_rate) AS shown_rate
FROM points WHERE metric_type IN ('write_ops_count', 'delete_ops_count') GROUP BY 1, 2"""


PARSE_METRIC_LINES = f"WITH {LOG} SELECT * FROM metric_lines"

LOG_BASED_METRICS = f"""
WITH {LOG}
SELECT {_MINUTE} AS minute_start, metric, coalesce(source, '') AS source, coalesce(op, '') AS op,
       count(*) AS n, NULL::BIGINT AS lag_sum_ms
FROM metric_lines WHERE metric = 'doc_count' GROUP BY 1, 2, 3, 4
UNION ALL
SELECT {_MINUTE}, metric, '', '', count(*), try_cast(sum(lag_ms) AS BIGINT)
FROM metric_lines WHERE metric <> 'doc_count' AND lag_ms IS NOT NULL GROUP BY 1, 2"""

DASHBOARD_REFRESH = f"""
WITH {LOG}, {POINTS}
SELECT 'live_qps' AS panel, op AS series, {_MINUTE} AS minute_start, count(*) / 60 AS reading
FROM live_ops GROUP BY 2, 3
UNION ALL
SELECT 'live_lag', 'all', {_MINUTE}, avg(lag_ms)
FROM metric_lines WHERE metric = 'lag_ms' AND lag_ms IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'backfilled', metric_type, minute_start, sum(mean)
FROM (SELECT metric_type, {floor_time("point_time", 60)} AS minute_start, avg(point_value) AS mean
      FROM counters GROUP BY 1, 2, series_id)
GROUP BY 2, 3
UNION ALL
SELECT 'database_ops', database_id, interval_start, shown_rate FROM ({_database_rates_sql(60)})"""

LIVE_THROUGHPUT_SLIDING = f"""
WITH {LOG},
nearby AS (
    SELECT *, {floor_time("logged_at", 10)} + to_seconds(unnest(range(0, 70, 10))) AS window_end
    FROM live_ops)
SELECT window_end, op, count(*) AS n, count(*) / 60 AS per_second
FROM nearby WHERE logged_at > window_end - INTERVAL 60 SECOND AND logged_at <= window_end
GROUP BY ALL"""

DATABASE_OPS_RATE = f"WITH {POINTS} {_database_rates_sql(300)}"

LAG_HISTOGRAM = f"""
WITH {LOG},
buckets AS (
    SELECT unnest(['lag_ms', 'potential_lag_ms']) AS metric, layout, bucket::INT AS bucket,
           CASE WHEN bucket > 0 THEN start + (bucket - 1) * width END AS lower_ms,
           CASE WHEN bucket <= finite THEN start + bucket * width END AS upper_ms
    FROM (SELECT *, unnest(range(finite + 2)) AS bucket
          FROM (VALUES ('standard', 0, 1000000000, 1), ('fine', 100, 250, 20))
               layouts(layout, start, width, finite)))
SELECT metric, layout, bucket, lower_ms,
       (SELECT count(lag_ms) FROM metric_lines
        WHERE metric = b.metric AND (lower_ms IS NULL OR lag_ms >= lower_ms)
                                AND (upper_ms IS NULL OR lag_ms < upper_ms)) AS n
FROM buckets b"""

LAG_PERCENTILES = f"""
WITH {LOG},
hours AS (
    SELECT {floor_time("logged_at", 3600)} AS hour_start, {_SORTED_LAGS} AS lags
    FROM metric_lines WHERE metric = 'lag_ms' AND lag_ms IS NOT NULL GROUP BY ROLLUP (hour_start))
SELECT hour_start, {_PERCENTILE_COLUMNS} FROM hours"""

PROPAGATION_CHECKS = f"""
WITH {LOG}
SELECT check_time, count(*) FILTER (logged_at > check_time - INTERVAL 2 MINUTE) AS ops_2min,
       count(logged_at) AS ops_5min, ops_2min = 0 AS quiet, ops_5min > 0 AS reporting
FROM generate_series(TIMESTAMPTZ '2026-03-10 08:00:00Z', TIMESTAMPTZ '2026-03-10 16:00:00Z',
                     INTERVAL 30 SECOND) checks(check_time)
LEFT JOIN live_ops ON logged_at > check_time - INTERVAL 5 MINUTE AND logged_at <= check_time
GROUP BY check_time"""

LAG_LOAD_MODEL = f"""
WITH {LOG},
examples AS (
    SELECT count(*) FILTER (metric = 'doc_count') / 60 AS x,
           list(lag_ms ORDER BY lag_ms) FILTER (metric = 'lag_ms' AND lag_ms IS NOT NULL) AS lags,
           lags[len(lags) // 2 + 1] AS median, ln(median + 1.0) AS y
    FROM metric_lines GROUP BY {_MINUTE})
SELECT count(*) AS minutes,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r2
FROM examples WHERE x > 0 AND median <= 10000"""

LAG_REPORT = f"""
WITH {PROBES},
in_time AS (
    SELECT c.cycle_id, probe_id, lag_ms,
           count(probe_id) OVER (PARTITION BY c.cycle_id) < docs_written AS short
    FROM probe_cycles c LEFT JOIN probes p
      ON p.cycle_id = c.cycle_id AND first_seen < started_at + INTERVAL 10 MINUTE),
cycles AS (
    SELECT cycle_id, count(probe_id) AS received, coalesce(bool_or(short), false) AS timed_out,
           {_SORTED_LAGS} AS lags
    FROM in_time GROUP BY ROLLUP (cycle_id))
SELECT cycle_id, received, timed_out, {_PERCENTILE_COLUMNS} FROM cycles"""

PROBE_COMPLETENESS = f"""
WITH {PROBES}
SELECT cycle_id, docs_written AS expected,
       (count(*) FILTER (first_seen < started_at + INTERVAL 10 MINUTE))::INT AS on_time,
       (count(first_seen) - on_time)::INT AS late,
       greatest(docs_written - count(first_seen), 0)::INT AS unseen,
       on_time >= docs_written AS complete,
       CASE WHEN complete THEN list(first_seen ORDER BY first_seen)[docs_written]
       END AS completed_at
FROM probe_cycles LEFT JOIN probes USING (cycle_id) GROUP BY cycle_id, docs_written"""
