"""Model the sink's median lag as a function of its load, using the sink's log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions.instants import MINUTE, floor_time
from tidemark.functions.metric_lines import DOC_COUNT, LAG
from tidemark.operators.percentiles import exact_percentiles
from tidemark.sources.logs import extract_metric_records

# Minutes with a median lag above this threshold count as backlog catch-up, not steady state.
CATCH_UP_LAG_MS = 10_000


def parse_minute_records(entries: DataFrame) -> DataFrame:
    """Parse the log once into distinct ``entry_id, metric, minute_start, instance_id, lag_ms``."""
    minute = floor_time("logged_at", MINUTE).alias("minute_start")
    records = extract_metric_records(entries, [DOC_COUNT, LAG])
    projected = records.select("entry_id", "metric", minute, "instance_id", "lag_ms")
    return materialize(projected.distinct(), "records")


def build_minute_profile(entries: DataFrame) -> DataFrame:
    """Return ``ops_per_second``, the count of ``lags`` and ``median_ms`` per logged minute."""
    return aggregate_minute_records(parse_minute_records(entries))


def aggregate_minute_records(records: DataFrame) -> DataFrame:
    """Aggregate the output of `parse_minute_records` by minute; see `build_minute_profile`."""
    op_counts = (
        records.filter(F.col("metric") == DOC_COUNT).groupBy("minute_start").count()
    )
    load = op_counts.select(
        "minute_start",
        (F.col("count") / MINUTE.total_seconds()).alias("ops_per_second"),
    )
    lags = records.filter(F.col("metric") == LAG)
    medians = exact_percentiles(lags, "lag_ms", "minute_start", [50])
    return load.join(
        medians.toDF("minute_start", "lags", "median_ms"), "minute_start", "full"
    )


def is_steady() -> Column:
    """Return a predicate for minutes that have operations and lags and are not catching up."""
    return F.isnotnull("ops_per_second") & (F.col("median_ms") <= CATCH_UP_LAG_MS)


def fit_load_model(profile: DataFrame) -> DataFrame:
    """Fit ``ln(1 + median lag) = intercept + slope * operations per second`` over steady minutes.

    Returns one row: ``minutes, slope, intercept, r2``. The coefficients are null unless the load
    varies, and ``r2`` is null unless both load and lag vary.
    """
    x = F.col("ops_per_second")
    y = F.log1p("median_ms")
    load_varies = F.min(x) < F.max(x)
    lag_varies = F.min(y) < F.max(y)
    return profile.filter(is_steady()).agg(
        F.count("*").alias("minutes"),
        F.when(load_varies, F.regr_slope(y, x)).alias("slope"),
        F.when(load_varies, F.regr_intercept(y, x)).alias("intercept"),
        F.when(load_varies & lag_varies, F.regr_r2(y, x)).alias("r2"),
    )
