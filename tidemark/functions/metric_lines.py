"""Format and parse the metric log lines emitted by the live sink."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.columns import ColumnOrName, as_column

# Line format: the marker, the metric name, then labels such as "source=live op=WRITE".
METRIC_MARKER = "MIGRATION_METRIC: "
DOC_COUNT = "doc_count"
LAG = "lag_ms"
POTENTIAL_LAG = "potential_lag_ms"
METRICS = (DOC_COUNT, LAG, POTENTIAL_LAG)
LABEL_PATTERNS = {"source": r"source=(\w+)", "op": r"op=(\w+)", "lag": r"lag=(\d+)"}


def format_metric(metric: str, **labels: ColumnOrName) -> Column:
    """Build the log message for one observation of a metric."""
    pairs = [
        F.concat(F.lit(f"{name}="), as_column(value).cast("string"))
        for name, value in labels.items()
    ]
    return F.concat_ws(" ", F.lit(METRIC_MARKER + metric), *pairs)


def matches_metric(message: ColumnOrName, metric: str) -> Column:
    """Check whether the marker followed by the metric name appears anywhere in a message."""
    return as_column(message).contains(METRIC_MARKER + metric)


def extract_metric_label(message: ColumnOrName, label: str) -> Column:
    """Extract a label's first value, or null if nothing matches (e.g. a negative lag)."""
    return F.nullif(F.regexp_extract(message, LABEL_PATTERNS[label], 1), F.lit(""))
