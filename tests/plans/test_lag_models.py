import math
import random

import pytest

from tests.support.rows import at, create_df, log_entry, collect_sorted_tuples
from tidemark.plans.anomalies import find_anomalies
from tidemark.plans.load_model import fit_load_model, build_minute_profile
from tidemark.sources.tables import SINK_LOGS

SLOPE, INTERCEPT = 0.8, 5.0
PROFILE_SCHEMA = "ops_per_second double, median_ms bigint"


def generate_synthetic_log(
    spark, ops_per_minute, slowdown=lambda minute, instance: 1, seed=0
):
    """Generate two hours of sink logs whose lag follows the load model, with random noise."""
    rng, messages = random.Random(seed), []
    for minute in range(120):
        n_ops = ops_per_minute(minute)
        for index in range(n_ops):
            instance = f"i-{index % 8}"
            time = at(60 * minute + rng.uniform(0, 59))
            baseline_lag = math.exp(INTERCEPT + SLOPE * n_ops / 60 + rng.gauss(0, 0.3))
            lag = int(baseline_lag * slowdown(minute, instance))
            messages.append(
                (time, "MIGRATION_METRIC: doc_count source=live op=WRITE", instance)
            )
            messages.append(
                (time, f"MIGRATION_METRIC: lag_ms source=live lag={lag}", instance)
            )
    return create_df(
        spark, SINK_LOGS.schema, [log_entry(n, *row) for n, row in enumerate(messages)]
    )


def waves(minute):
    return int(70 + 30 * math.sin(minute / 6))


def test_load_model_predicts_lag_on_held_out_data(spark):
    model = fit_load_model(
        build_minute_profile(generate_synthetic_log(spark, waves))
    ).first()
    assert (model.minutes, model.slope) == (120, pytest.approx(SLOPE, abs=0.05))

    high_load_df = generate_synthetic_log(
        spark, lambda minute: waves(minute) + 40, seed=1
    )
    held_out = collect_sorted_tuples(
        build_minute_profile(high_load_df), "ops_per_second", "median_ms"
    )
    errors = [
        model.intercept + model.slope * x - math.log1p(lag) for x, lag in held_out
    ]
    assert sum(map(abs, errors)) / len(errors) < 0.06


@pytest.mark.parametrize(
    ("minutes", "expected"),
    [
        ([], (0, None, None, None)),
        (
            [(1.0, 5), (1.0, 9), (2.0, 10_001), (3.0, None), (None, 5)],
            (2, None, None, None),
        ),
        ([(1.0, 0), (2.0, 0)], (2, 0.0, 0.0, None)),
    ],
)
def test_load_model_handles_empty_and_zero_variance_input(spark, minutes, expected):
    assert collect_sorted_tuples(
        fit_load_model(create_df(spark, PROFILE_SCHEMA, minutes))
    ) == [expected]


def test_healthy_sink_has_no_anomalies(spark):
    assert (
        collect_sorted_tuples(find_anomalies(generate_synthetic_log(spark, waves)))
        == []
    )


def test_detects_injected_faults_without_false_positives(spark):
    def ops_per_minute(minute):
        return {20: 0, 21: 0, 40: 4}.get(minute, waves(minute))

    def slowdown(minute, instance):
        return (
            30 if minute == 10 else 4 if instance == "i-3" and 50 <= minute < 110 else 1
        )

    anomalies_df = find_anomalies(
        generate_synthetic_log(spark, ops_per_minute, slowdown)
    )
    assert collect_sorted_tuples(
        anomalies_df, "signal", "period_start", "period_end", "instance_id"
    ) == [
        ("instance_lag", at(60 * 50), at(60 * 110), "i-3"),
        ("lag", at(60 * 10), at(60 * 11), None),
        ("silence", at(60 * 20), at(60 * 22), None),
        ("throughput", at(60 * 40), at(60 * 41), None),
    ]


def test_detects_load_shift_between_instances_but_ignores_constant_skew(spark):
    log_df = generate_synthetic_log(spark, waves).replace(
        ["i-6", "i-7"], "i-5", "instance_id"
    )
    in_shift_window = log_df.logged_at.between(at(60 * 50), at(60 * 110))
    reassigned_df = log_df.filter(in_shift_window).replace(
        ["i-1", "i-2"], "i-0", "instance_id"
    )
    anomalies_df = find_anomalies(reassigned_df.union(log_df.filter(~in_shift_window)))
    assert collect_sorted_tuples(
        anomalies_df, "signal", "instance_id", "period_start"
    ) == [
        ("instance_throughput", instance, at(60 * 50))
        for instance in ("i-0", "i-1", "i-2")
    ]


def test_detects_dead_instance_and_ongoing_outage(spark):
    log_df = generate_synthetic_log(
        spark, lambda minute: waves(minute) if minute < 90 else 0
    )
    active_log_df = log_df.filter(
        (log_df.instance_id != "i-4") | (log_df.logged_at < at(60 * 50))
    )
    errors_df = create_df(
        spark, SINK_LOGS.schema, [log_entry(-1, at(60 * 120), "commit failed")]
    )
    anomalies_df = find_anomalies(active_log_df.union(errors_df))
    assert collect_sorted_tuples(
        anomalies_df, "signal", "instance_id", "period_start", "period_end", "observed"
    ) == [
        ("instance_throughput", "i-4", at(60 * 50), at(60 * 110), 0),
        ("silence", None, at(60 * 90), at(60 * 120), 0),
    ]
