"""Spreadsheet-compatible CSV, with a header and a UTF-8 byte-order mark in each file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rosterlake.schema import ddl
from rosterlake.sources.folder import RETRY_SUFFIX, Folder, escape_glob
from rosterlake.sources.scratch import empty_dataframe

BYTE_ORDER_MARK = "\ufeff"
SHEET_ROWS = 1_048_575
DAY_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# RFC 4180 quoting. With default options, Spark's reader would alter line breaks and NUL in values.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


def sheet_writer(
    df: DataFrame, time_format: str = TIME_FORMAT, max_rows_per_file: int = SHEET_ROWS
) -> DataFrameWriter:
    """Return a CSV writer that preserves whitespace and limits the number of rows per file."""
    first_col = df.columns[0]
    return (
        df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
        .write.format("csv")
        .options(
            **_DIALECT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
        .options(timestampNTZFormat=time_format, maxRecordsPerFile=max_rows_per_file)
    )


def read_sheets(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """Read :func:`sheet_writer` output from ``paths``, filling null strings with ``''``."""
    if not paths:
        return empty_dataframe(spark, ddl(columns))
    return (
        spark.read.schema(ddl(columns))
        .options(**_DIALECT, multiLine=True, recursiveFileLookup=True, mode="FAILFAST")
        .option("timestampNTZFormat", time_format)
        .csv([escape_glob(path) for path in paths])
        .fillna("")
    )


class ReportFolder:
    """Append-only CSV reports, each stored in its own subfolder and visible once complete."""

    def __init__(self, folder: Folder, columns: Sequence[str]) -> None:
        self.folder = folder
        self.columns = columns

    def names(self) -> list[str]:
        return self.folder.marked("_SUCCESS")

    def has(self, name: str) -> bool:
        """Check whether report ``name``, or a retry of it, was written successfully."""
        return self.folder.has_match(f"{escape_glob(name)}{{,{RETRY_SUFFIX}}}/_SUCCESS")

    def add(self, name: str, df: DataFrame) -> str:
        """Write a report without overwriting earlier ones and return its assigned name."""
        name = self.folder.unused_name(name)
        sheet_writer(df.select(*self.columns)).save(self.folder.join(name))
        if not self.folder.exists(f"{name}/_SUCCESS"):
            (self.folder / name).create_text("_SUCCESS")
        return name

    def add_once(self, name: str, df: DataFrame) -> None:
        if not self.has(name):
            self.add(name, df)

    def read(self, name: str | None = None) -> DataFrame:
        """Read one report, or all completed reports (no rows if the folder is missing)."""
        paths = [
            self.folder.join(report) for report in ([name] if name else self.names())
        ]
        return read_sheets(self.folder.spark, paths, self.columns)
