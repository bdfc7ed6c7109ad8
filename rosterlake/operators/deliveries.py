"""Ingest delivered files into Bronze: discover rosters, validate them and parse the valid ones.

Lines are never shuffled. Validation aggregates them to a few rows per file, and parsing looks up
each line's header in the file table, so files with different headers are read in the same scan.
The text is scanned twice in total.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.delimited import nullify_markers, split_fields
from rosterlake.functions.general import with_pushdown_barrier, reusable
from rosterlake.functions.periods import period_label, parse_period_from_path
from rosterlake.operators.skew import expand_range, lookup_join
from rosterlake.schema import FILE_KEY, KNOWN_HEADERS, OTHER_FIELDS, RAW_COLUMNS
from rosterlake.sources.inbox import ROSTER_SUFFIX, Inbox, is_unreadable
from rosterlake.sources.scratch import materialize

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
SUPERSEDED = "superseded"
UNREADABLE = "unreadable"


def build_file_inventory(listing: DataFrame, fallback_year: int) -> DataFrame:
    """Filter the listing to roster files and add their ``source_file`` name and period.

    If a file's directory has no period, the listing's ``first_year`` is used when available.
    """
    year_cols = ["first_year"] if "first_year" in listing.columns else []
    default_year = F.coalesce(*year_cols, F.lit(fallback_year))
    name = F.substring_index("file_path", "/", -1)
    is_roster = (
        name.endswith(ROSTER_SUFFIX) & ~name.startswith("_") & ~name.startswith(".")
    )
    return listing.filter(is_roster).withColumns(
        {
            "source_file": name,
            **parse_period_from_path(F.col("file_path"), default_year),
        }
    )


def _summarize_files(shapes: DataFrame) -> DataFrame:
    """Return the header, record count and first malformed line of each non-empty file.

    ``shapes`` groups each file's lines by field count. The first group contains the header, so the
    second starts at the first malformed record.
    """
    file_window = Window.partitionBy("file_id").orderBy("first_line_no")
    names = F.col("header_names")
    is_invalid_header = F.col("width").isNull() | (
        F.size(F.array_distinct(names)) < F.size(names)
    )
    return (
        shapes.withColumns(
            {
                "place": F.row_number().over(file_window),
                "next_line_no": F.lead("first_line_no").over(file_window),
                "records": F.sum("lines").over(Window.partitionBy("file_id")) - 1,
            }
        )
        .filter(F.col("place") == 1)
        .withColumn("header_names", split_fields(F.col("first_line")))
        .select(
            *(
                name
                for name in ("file_path", "file_id", "checksum")
                if name in shapes.columns
            ),
            F.col("first_line").alias("header"),
            "header_names",
            "records",
            F.when(is_invalid_header, F.col("first_line_no"))
            .otherwise(F.col("next_line_no"))
            .alias("first_bad_line"),
        )
    )


def validate_files(files: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add the header, record count and ``verdict`` to each file from :func:`build_file_inventory`.

    A file is ``empty`` if it has no header, and ``malformed`` if any line has invalid quoting or a
    different field count from the header. Among well-formed files with the same period and name,
    the one whose path sorts last is ``ok`` and the rest are ``superseded``. A file that Spark can't
    open because of its name is ``unreadable``. A checksum column in ``files`` takes precedence.
    """
    is_valid = F.col("header").isNotNull() & F.col("first_bad_line").isNull()
    max_valid_path = F.max(F.when(is_valid, F.col("file_path"))).over(
        Window.partitionBy(*FILE_KEY)
    )
    verdict = (
        F.when(F.col("header").isNull() & is_unreadable(F.col("file_path")), UNREADABLE)
        .when(F.col("header").isNull(), EMPTY)
        .when(~is_valid, MALFORMED)
        .when(F.col("file_path") < max_valid_path, SUPERSEDED)
        .otherwise(OK)
    )
    headers = _summarize_files(
        shapes.drop("checksum") if "checksum" in files.columns else shapes
    )
    return files.join(headers, "file_path", "left").withColumns(
        {"verdict": verdict, "records": F.coalesce("records", F.lit(0))}
    )


@reusable
def _header_positions() -> dict[str, Column]:
    """Return the zero-based positions of a file's known headers (-1 if absent) and extra ones."""
    names = F.col("header_names")
    known_headers = F.lit(list(KNOWN_HEADERS))
    extra_headers = F.array_except(names, known_headers)

    def get_positions(headers: Column) -> Column:
        return F.transform(
            headers, lambda header: F.array_position(names, header).cast("int") - 1
        )

    extra_positions = F.map_from_arrays(extra_headers, get_positions(extra_headers))
    return {
        "known_places": get_positions(known_headers),
        "other_places": extra_positions,
    }


@reusable
def _bronze_columns() -> list[Column]:
    """Build Bronze columns from a record's ``fields`` and its file's :func:`_header_positions`."""

    def get_field(position: Column) -> Column:
        return nullify_markers(F.get("fields", position))

    extra_fields = F.transform_values(
        "other_places", lambda _, position: get_field(position)
    )
    return [
        *(
            get_field(F.get("known_places", i)).alias(name)
            for i, name in enumerate(RAW_COLUMNS)
        ),
        *map(F.col, FILE_KEY),
        F.when(F.size("other_places") > 0, extra_fields).alias(OTHER_FIELDS),
    ]


@dataclass(frozen=True)
class Delivery:
    """An inbox and the validation results for its ``files``."""

    inbox: Inbox
    files: DataFrame

    @classmethod
    def check(
        cls, inbox: Inbox, fallback_year: int, listing: DataFrame | None = None
    ) -> "Delivery":
        """Validate the files in an inbox, reusing ``listing`` if provided."""
        files = build_file_inventory(
            inbox.listing() if listing is None else listing, fallback_year
        )
        return cls(
            inbox, materialize(validate_files(files, inbox.shapes()), "verdicts")
        )

    def accepted(self) -> DataFrame:
        return self.files.filter(F.col("verdict") == OK)

    def refused(self) -> DataFrame:
        return self.files.filter(F.col("verdict") != OK)

    def plain_rows(self) -> DataFrame:
        """Parse the accepted files into Bronze rows in one scan, using each file's own header.

        A scan can't identify the first line of a file, so all lines equal to the header are
        excluded here. :meth:`header_rows` recovers the ones that count as records.
        """
        return self._records(self._plain_lines, **_header_positions()).select(
            *_bronze_columns()
        )

    def header_rows(self, parsed_rows: DataFrame) -> DataFrame:
        """Return Bronze rows for headers repeated mid-file.

        Their number is each file's record count minus its row count in ``parsed_rows``, the
        materialized output of :meth:`plain_rows`.
        """
        get_header_lines = partial(self._header_lines, parsed_rows)
        return self._records(get_header_lines, **_header_positions()).select(
            *_bronze_columns()
        )

    def bronze_rows(self) -> DataFrame:
        """Parse each record of the accepted files once and materialize it to shared storage."""
        parsed_rows = materialize(self.plain_rows(), "delivered")
        return parsed_rows.unionByName(
            materialize(self.header_rows(parsed_rows), "delivered")
        )

    def cells(self) -> DataFrame:
        """Unpivot accepted files to one row per non-null ``value``, with its ``header_name``."""
        cols = {"header_names": F.col("header_names")}
        parsed = self._records(self._plain_lines, **cols)
        records = parsed.unionByName(
            self._records(partial(self._header_lines, parsed), **cols)
        )
        cell = F.explode(F.arrays_zip("header_names", "fields")).alias("cell")
        return (
            records.select("file_id", cell)
            .select(
                "file_id",
                F.col("cell.header_names").alias("header_name"),
                nullify_markers(F.col("cell.fields")).alias("value"),
            )
            .filter(F.col("value").isNotNull())
        )

    def manifest_entries(self, read_at: datetime) -> DataFrame:
        return self.accepted().select(
            F.col("source_file").alias("archivo"),
            period_label().alias("periodo"),
            F.col("records").alias("filas_leidas"),
            F.lit("OK").alias("estado"),
            F.lit(read_at.isoformat()).cast("timestamp_ntz").alias("logged_at"),
        )

    def _plain_lines(self, files: DataFrame) -> DataFrame:
        lines = lookup_join(self.inbox.lines(), files, ["file_id"])
        return lines.filter(F.col("line") != F.col("header"))

    @staticmethod
    def _header_lines(parsed_rows: DataFrame, files: DataFrame) -> DataFrame:
        file_counts = files.join(
            parsed_rows.groupBy(*FILE_KEY).count(), list(FILE_KEY), "left"
        )
        start = F.coalesce("count", F.lit(0)) + 1
        return expand_range(file_counts, "copy", start, F.col("records")).withColumn(
            "line", F.col("header")
        )

    def _records(
        self, get_lines: Callable[[DataFrame], DataFrame], **file_columns: Column
    ) -> DataFrame:
        """Split lines into ``fields``, keeping their file's lineage and ``file_columns``."""
        meta_cols = ("file_id", *FILE_KEY, *file_columns)
        files = (
            self.accepted()
            .withColumns(file_columns)
            .select(*meta_cols, "header", "records")
        )
        fields = with_pushdown_barrier(split_fields(F.col("line")))
        return get_lines(files).select(*meta_cols, fields.alias("fields"))
