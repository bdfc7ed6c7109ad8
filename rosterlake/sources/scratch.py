"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.session import use_bulk_settings
from rosterlake.sources.folder import escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COMPACT_FILE_ROWS = 250_000


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="rosterlake-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.match(r"local($|\[|-cluster)", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = Path(_local_temp_dir().name).as_uri()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


class WorkingTables:
    """Tracks the tables written by :func:`materialize` within one :func:`working_tables` scope."""

    def __init__(self, parent: "WorkingTables | None") -> None:
        self._enclosing = parent
        self._tables: dict[str, DataFrame] = {}

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from this scope's cleanup, moving it to the enclosing scope if any."""
        for path in [
            path for path, tracked in self._tables.items() if tracked is table
        ]:
            del self._tables[path]
            if self._enclosing:
                self._enclosing._tables[path] = table
        return table

    def _free(self) -> None:
        for path, table in self._tables.items():
            spark = table.sparkSession
            hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


_active_working_tables: ContextVar[WorkingTables | None] = ContextVar(
    "working_tables", default=None
)


@contextmanager
def working_tables() -> Iterator[WorkingTables]:
    """Open a scope that, on exit, deletes only the tables materialized within it."""
    scope = WorkingTables(_active_working_tables.get())
    token = _active_working_tables.set(scope)
    try:
        yield scope
    finally:
        _active_working_tables.reset(token)
        scope._free()


def materialize(df: DataFrame, prefix: str, **options: str | int) -> DataFrame:
    """Write ``df`` to shared storage and read it back, computing it once and truncating lineage."""
    path = scratch_path(df.sparkSession, prefix)
    df.write.options(**options).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    if scope := _active_working_tables.get():
        scope._tables[path] = table
    return table


def materialize_compact(df: DataFrame, prefix: str) -> DataFrame:
    """Run :func:`materialize` with bounded splits and zstd compression, for full roster scans.

    Spark adds an open cost per file when sizing splits, so capping the rows per file keeps a later
    scan from packing more rows into a split just because they compress better.
    """
    with use_bulk_settings(df.sparkSession):
        return materialize(
            df, prefix, compression="zstd", maxRecordsPerFile=COMPACT_FILE_ROWS
        )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
