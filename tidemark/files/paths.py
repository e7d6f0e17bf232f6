"""Path utilities and safe write helpers for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import datetime
from functools import cached_property

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_TIMESTAMP_SETTING = "spark.sql.parquet.outputTimestampType"


def microsecond_writer(df: DataFrame) -> DataFrameWriter:
    """Return ``df.write``, raising if Parquet timestamps would be truncated to milliseconds.

    A high-water mark that loses microsecond precision would silently allow stale changes.
    """
    if df.sparkSession.conf.get(_TIMESTAMP_SETTING).upper() == "TIMESTAMP_MILLIS":
        raise RuntimeError(f"set {_TIMESTAMP_SETTING} to TIMESTAMP_MICROS")
    return df.write


class SharedPath:
    """A file or directory path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        if not location:
            raise ValueError("a path is required")
        self._spark = spark
        self._location = location

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding hidden ones that Spark ignores."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._path)
        )
        # Fetch the listing as a single "{path,path,...}" string to avoid per-entry JVM calls.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        scheme = listing[1:].partition(":")[0]
        names = (
            path.rpartition("/")[2] for path in listing[1:-1].split(f",{scheme}:/")
        )
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._file_system.deleteOnExit(temp_dir._path)
        return temp_dir

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def move_if_present(self, target: SharedPath) -> None:
        """Call `move_to`, ignoring the error if another process has already moved this path."""
        try:
            self.move_to(target)
        except (OSError, Py4JJavaError):
            if self.exists():
                raise

    def set_modified(self, modified_at: datetime) -> None:
        """Set this file's modification time with millisecond precision."""
        self._file_system.setTimes(
            self._path, round(modified_at.timestamp() * 1000), -1
        )

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file atomically."""
        with self._atomic_output() as output:
            output.write(text.encode())

    def write_concatenation(self, parts: Iterable[SharedPath]) -> None:
        """Concatenate the files in ``parts`` and write the result to this path atomically."""
        with self._atomic_output() as output:
            for part in parts:
                with closing(part._file_system.open(part._path)) as stream:
                    stream.transferTo(output)

    @contextmanager
    def _atomic_output(self) -> Iterator[JavaObject]:
        temp_path = self._java("org.apache.hadoop.fs.Path")(
            self._file_system.makeQualified(self._path).getParent(),
            f"_draft-{uuid.uuid4().hex}",
        )
        with closing(self._file_system.create(temp_path, False)) as output:
            yield output
        if not self.exists() and self._file_system.rename(temp_path, self._path):
            return
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        context.rename(temp_path, self._file_system.makeQualified(self._path), options)

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> JavaObject:
        return getattr(self._spark._jvm, class_name)
