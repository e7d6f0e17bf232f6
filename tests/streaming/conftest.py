from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tests.support.rows import write_parquet
from tidemark.sources.tables import Table
from tidemark.streaming.replay import PlannedStop
from tidemark.streaming.runner import StreamOptions


@dataclass
class StreamInputFolder:
    """A streaming source directory that tests populate one Parquet file at a time."""

    spark: SparkSession
    folder: Path
    files: int = 0

    def deliver(self, table: Table, rows: list[tuple]) -> DataFrame:
        """Write the rows to a new file and return a streaming DataFrame over the directory."""
        self.files += 1
        staging_path = Path(write_parquet(self.folder / "_draft", table.schema, rows))
        staging_path.rename(self.folder / f"{self.files}.parquet")
        return table.read_stream(self.spark, str(self.folder))


@pytest.fixture
def inbox(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "inbox")


@pytest.fixture
def scan_inbox(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "scan")


@pytest.fixture
def crash_after_commit():
    """Return a runner that fails a stream after its next batch commits, before checkpointing."""

    def raise_planned_stop(batch):
        raise PlannedStop(batch.commit_id)

    def run_until_crash(start_query):
        with pytest.raises(StreamingQueryException, match="PlannedStop"):
            start_query(
                StreamOptions(after_commit=raise_planned_stop)
            ).awaitTermination()

    return run_until_crash
