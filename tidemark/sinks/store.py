"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions. A commit therefore writes its rows to new, unreferenced
directories and then publishes one small manifest that lists them::

    <root>/data/<attempt>/<table>/part-*.parquet
    <root>/commits/<commit id>.json

A failed write publishes no manifest, so readers never see partial data. A repeated commit id is
skipped, which makes retries idempotent. Manifests of different commits never collide, so writers
can append concurrently without a lock. Published files are never modified or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidemark.files.paths import SharedPath, microsecond_writer
from tidemark.files.scratch import NO_SUCCESS_FILE
from tidemark.sinks.manifests import Manifest, Manifests, Segment

Schema = StructType | str
# Callback that takes the time a commit's table writes finished and returns the rows for each log.
LogEntries = Callable[[datetime], Mapping[str, DataFrame]]

# Small pages allow fine-grained page skipping when filtering on a segment's sort column.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}
_ATTEMPT_TIME_FORMAT = "%Y%m%dT%H%M%S"


class Store:
    """A transactional store for the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str | SharedPath) -> None:
        self.spark = spark
        self.root = SharedPath(spark, str(root))
        self._manifests = Manifests(self.root)

    def has_commit(self, commit_id: str | None) -> bool:
        """Return whether this commit is published. If so, also publish any of its staged logs."""
        manifest = None if commit_id is None else self._manifests.find(commit_id)
        if manifest is not None:
            self._release_logs(manifest)
        return manifest is not None

    def commit_count(self) -> int:
        """Return the number of published commits."""
        return self._manifests.total().sequence

    def segments(self, table: str) -> list[Segment]:
        """Return a table's current segments."""
        return [
            segment
            for segment in self._manifests.total().added
            if segment.table == table
        ]

    def retired_folders(
        self, longest_commit: timedelta = timedelta(days=2)
    ) -> list[str]:
        """List unreferenced directories for a retention policy to expire.

        Those of failed attempts are included after ``longest_commit``, when no write can be running.
        """
        snapshot = self._manifests.total()
        data_dir = self.root / "data"
        cutoff = (datetime.now(UTC) - longest_commit).strftime(_ATTEMPT_TIME_FORMAT)
        old_attempts = [
            name for name in data_dir.names() if name.partition("-")[0] <= cutoff
        ]
        candidates = {
            f"data/{name}/{table}"
            for name in old_attempts
            for table in (data_dir / name).names()
        }
        unreferenced = candidates.union(snapshot.retired) - {
            segment.folder for segment in snapshot.added
        }
        return [str(self.root / folder) for folder in sorted(unreferenced)]

    def schema(self, table: str) -> StructType:
        """Return the schema of a table's most recent write."""
        schemas = self._manifests.total().schemas
        if table not in schemas:
            raise LookupError(f"{self.root} has no table {table!r}")
        return StructType.fromJson(schemas[table])

    def read(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read a table's current snapshot. Later commits do not affect the returned DataFrame.

        Given a ``schema``, a table that has not been written yet reads as empty.
        """
        return self.read_segments(self.segments(table), schema or self.schema(table))

    def read_segments(self, segments: Sequence[Segment], schema: Schema) -> DataFrame:
        """Read the given segments into one DataFrame."""
        if not segments:
            row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            return (
                self.spark.range(0)
                .select(F.inline(F.lit(None).cast(ArrayType(row_type))))
                .limit(0)
            )
        paths = [str(self.root / segment.folder) for segment in segments]
        return self.spark.read.schema(schema).parquet(*paths)

    def log_folder(self, name: str) -> SharedPath:
        """Get or create a log's append-only Parquet directory, for batch or streaming reads."""
        folder = self.root / name
        folder.make_folder()
        return folder

    def commit(
        self,
        tables: Mapping[str, DataFrame],
        commit_id: str | None = None,
        *,
        replace: Collection[str] = (),
        retire: Iterable[Segment] = (),
        stamps: Mapping[str, Column] | None = None,
        logs: LogEntries | None = None,
        in_parallel: bool = False,
    ) -> dict[str, int]:
        """Append to several tables atomically and return the number of rows written to each.

        Tables named in ``replace`` are overwritten; only one writer may overwrite a table at a time.
        Alternatively, the new rows can replace the segments in ``retire``, in which case the commit
        has no effect if another writer has already retired any of them.
        ``stamps`` maps a table to an integer expression whose maximum is recorded on the new segment.
        ``logs`` are staged after the tables and moved into place once the commit is published.

        Use ``in_parallel`` only if the DataFrames share no inputs other than files and cached data.
        Spark evaluates expressions over other in-memory data during planning, which is not thread-safe.
        """
        if self.has_commit(commit_id):
            return dict.fromkeys(tables, 0)
        attempt_id = f"{datetime.now(UTC):{_ATTEMPT_TIME_FORMAT}}-{uuid.uuid4().hex}"
        table_segments = self._write_all(tables, stamps or {}, attempt_id, in_parallel)
        log_segments = (
            self._write_all(logs(datetime.now(UTC)), {}, attempt_id, in_parallel)
            if logs
            else []
        )
        snapshot = self._manifests.total()
        source_folders = [segment.folder for segment in retire]
        replaced_folders = [
            segment.folder for segment in snapshot.added if segment.table in replace
        ]
        manifest = Manifest(
            sequence=snapshot.sequence,
            schemas={
                name: tables[name].schema.toNullable().jsonValue() for name in tables
            },
            added=[segment for segment in table_segments if segment.rows],
            retired=source_folders + replaced_folders,
            requires=source_folders,
            logged=[segment.folder for segment in log_segments if segment.rows],
        )
        self._manifests.publish(commit_id or attempt_id, manifest)
        self._release_logs(manifest)
        return {segment.table: segment.rows for segment in table_segments}

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and read it back."""
        self.commit({table: df}, replace=[table])
        return self.read(table)

    def _write_all(
        self,
        tables: Mapping[str, DataFrame],
        stamps: Mapping[str, Column],
        attempt_id: str,
        in_parallel: bool,
    ) -> list[Segment]:
        @inheritable_thread_target(self.spark)
        def write_segment(table: str) -> Segment:
            folder = f"data/{attempt_id}/{table}"
            observation = Observation()
            max_stamp = F.max(stamps.get(table, F.lit(None).cast("long"))).alias(
                "stamp"
            )
            writer = microsecond_writer(
                tables[table].observe(
                    observation, F.count("*").alias("rows"), max_stamp
                )
            )
            writer.options(**_SMALL_PAGE_OPTIONS, **NO_SUCCESS_FILE).parquet(
                str(self.root / folder)
            )
            return Segment(table, folder, **observation.get)

        with ThreadPoolExecutor(max_workers=len(tables) if in_parallel else 1) as pool:
            return list(pool.map(write_segment, tables))

    def _release_logs(self, manifest: Manifest) -> None:
        """Move a commit's staged log entries into their log directories, if not already moved."""
        for folder in manifest.logged:
            _, attempt_id, log_name = folder.split("/")
            if (self.root / folder).exists():
                (self.root / folder).move_to(
                    self.log_folder(log_name) / f"batch={attempt_id}"
                )
