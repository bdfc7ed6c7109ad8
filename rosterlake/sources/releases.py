"""Timestamped Gold releases for consumers. The latest published release is current.

A release holds the snapshot, the duplicate quarantine and the yearly cuts of one run. They are
published atomically, and the previous snapshot, quarantine and cuts are retired together::

    gold/CURRENT
    gold/roster_241216_0830/snapshot/part-*.parquet
                           /quarantine/part-*.parquet
                           /cuts/year=2024/cut_2024_00001.parquet
                           /sheets/year=2024/cut_2024_00001.csv
                           /allow_list/part-*.parquet
                           /_PUBLISHED
"""

import itertools
import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.demographics import age_at_cutoff, age_band
from rosterlake.functions.general import reusable
from rosterlake.functions.identity import person_id
from rosterlake.schema import FIELDS, GOLD_COLUMNS, PERIOD, QUARANTINE_COLUMNS, ddl
from rosterlake.session import use_bulk_settings, together
from rosterlake.sources.folder import Folder, OwnedFolders, escape_glob
from rosterlake.sources.scratch import empty_dataframe
from rosterlake.sources.sheets import DAY_FORMAT, SHEET_ROWS, read_sheets, sheet_writer

CLUSTER_KEY = ("nombre_centro", "fecha_corte", "genero_normalizado", "grupo_etario")

_SNAPSHOT_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 10,
    "parquet.block.row.count.limit": 1_000_000,
}
_RELEASE_NAME = re.compile(r"roster_(\d{6}_\d{4})(_\d{4})?")
_PUBLISHED, _RETIRED = "_PUBLISHED", "_RETIRED"
_POINTER = "CURRENT"


@reusable
def _derived_columns() -> dict[str, Column]:
    age = age_at_cutoff("fecha_nacimiento", "fecha_corte")
    return {"id_pcte": person_id(), "edad_en_fecha_corte": age}


def cluster_sort(gold_df: DataFrame) -> DataFrame:
    """Sort globally by :data:`CLUSTER_KEY`, so that part files read in name order are sorted.

    A row hash is the last range key, which spreads a skewed cluster over adjacent partitions.
    The person id, age and age band are derived columns, so they are dropped before the shuffle
    and recomputed afterwards. The birth date is shuffled as a date and placed next to the other
    high-cardinality columns, so that the remaining columns compress as one contiguous run.
    """
    derived_cols = _derived_columns()
    birth_date = F.col("fecha_nacimiento")
    band = age_band(derived_cols["edad_en_fecha_corte"])
    range_keys = [
        F.asc_nulls_last(band if name == "grupo_etario" else name)
        for name in CLUSTER_KEY
    ]
    other_cols = gold_df.drop(*derived_cols, "grupo_etario", "fecha_nacimiento").columns
    return (
        gold_df.select(*other_cols, birth_date.cast("date").alias("fecha_nacimiento"))
        .repartitionByRange(*range_keys, F.xxhash64(*FIELDS, *PERIOD))
        .withColumns(
            derived_cols | {"fecha_nacimiento": birth_date.cast("timestamp_ntz")}
        )
        .withColumn("grupo_etario", age_band(F.col("edad_en_fecha_corte")))
        .select(gold_df.columns)
        .sortWithinPartitions(*map(F.asc_nulls_last, CLUSTER_KEY))
    )


def cluster_index(snapshot: DataFrame) -> DataFrame:
    """Return the 1-based first and last row position of each cluster in a stored snapshot.

    Positions come from per-file row indexes, so only the file list (one row per file) is sorted.
    """
    file_ranges = snapshot.groupBy(
        *CLUSTER_KEY, F.col("_metadata.file_name").alias("file")
    ).agg(
        (F.min("_metadata.row_index") + 1).alias("first"),
        (F.max("_metadata.row_index") + 1).alias("last"),
    )
    offsets = (
        file_ranges.groupBy("file")
        .agg(F.max("last").alias("rows"))
        .withColumn(
            "offset", F.sum("rows").over(Window.orderBy("file")) - F.col("rows")
        )
    )
    return (
        file_ranges.join(offsets, "file")
        .groupBy(*CLUSTER_KEY)
        .agg(
            F.min(F.col("offset") + F.col("first")).alias("first_position"),
            F.max(F.col("offset") + F.col("last")).alias("last_position"),
        )
    )


def _partition_by_year(cut_df: DataFrame, gather: bool = True) -> DataFrame:
    """Copy ``anio`` to a ``year`` partition column, so that each file keeps all Gold columns."""
    df = cut_df.select(*GOLD_COLUMNS, F.col("anio").alias("year"))
    return df.hint("rebalance", "year") if gather else df


class Release:
    """The outputs of one Gold run. A missing output is read as an empty DataFrame."""

    def __init__(self, parent: Folder, name: str) -> None:
        self.name = name
        self.stamp = _RELEASE_NAME.fullmatch(name).group(1)
        self.folder = parent / name

    def write_snapshot(self, gold_df: DataFrame) -> None:
        sorted_df = cluster_sort(gold_df.select(*GOLD_COLUMNS))
        with use_bulk_settings(gold_df.sparkSession):
            sorted_df.write.options(**_SNAPSHOT_OPTIONS).parquet(
                self.folder.join("snapshot")
            )

    def write_quarantine(self, duplicates: DataFrame) -> None:
        df = duplicates.select(*QUARANTINE_COLUMNS).hint("rebalance")
        df.write.parquet(self.folder.join("quarantine"))

    def write_cuts(self, cut_df: DataFrame) -> None:
        writer = _partition_by_year(cut_df).write.option("compression", "zstd")
        writer.partitionBy("year").parquet(self.folder.join("cuts"))
        self._name_by_year("cuts", "parquet")

    def write_sheets(
        self, cut_df: DataFrame | None = None, sheet_rows: int = SHEET_ROWS
    ) -> None:
        """Write ``cut_df`` as CSV. Defaults to the stored cuts, already partitioned by year."""
        df = (
            _partition_by_year(self.cuts(), gather=False)
            if cut_df is None
            else _partition_by_year(cut_df)
        )
        writer = sheet_writer(df, DAY_FORMAT, sheet_rows)
        with use_bulk_settings(df.sparkSession):
            writer.partitionBy("year").save(self.folder.join("sheets"))
        self._name_by_year("sheets", "csv")

    def _name_by_year(self, output: str, suffix: str) -> None:
        """Rename new part files to include the year, so they stay identifiable when shared."""
        files = self.folder.glob(f"{output}/year=*/part-*.{suffix}")
        renames = []
        for year, year_files in itertools.groupby(
            files, lambda file: re.split("[=/]", file)[2]
        ):
            for number, file in enumerate(year_files, 1):
                name = f"{output}/year={year}/cut_{year}_{number:05d}.{suffix}"
                renames.append(partial(self.folder.rename, file, name))
        together(self.folder.spark, *renames)

    def write_allow_list(self, centre_names: DataFrame) -> None:
        centre_names.write.parquet(self.folder.join("allow_list"))

    def finish(self, **metadata) -> None:
        self.folder.create_text(_PUBLISHED, json.dumps(metadata))

    def notes(self) -> dict:
        return json.loads(self.folder.read_text(_PUBLISHED))

    def snapshot(self) -> DataFrame:
        return self._parquet("snapshot", GOLD_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._parquet("quarantine", QUARANTINE_COLUMNS)

    def cuts(self) -> DataFrame:
        return self._parquet("cuts", GOLD_COLUMNS)

    def allow_list(self) -> DataFrame:
        return self._parquet("allow_list", ["nombre_centro"])

    def cut_years(self) -> list[int]:
        return sorted(
            int(name.split("=")[1]) for name in self.folder.glob("cuts/year=*")
        )

    def sheets(self) -> DataFrame:
        paths = [self.folder.join("sheets")] if self.folder.exists("sheets") else []
        return read_sheets(self.folder.spark, paths, GOLD_COLUMNS, DAY_FORMAT)

    def _parquet(self, output: str, columns: Sequence[str]) -> DataFrame:
        if not self.folder.exists(output):
            return empty_dataframe(self.folder.spark, ddl(columns))
        reader = self.folder.spark.read.schema(ddl(columns)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(escape_glob(self.folder.join(output)))


class GoldFolder:
    """The folder that holds the releases. Anything else in it is ignored."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._own = OwnedFolders(folder)

    def draft(self, timestamp: str) -> Release:
        """Create a draft release that is invisible to readers until it is published."""
        return Release(
            self.folder, self._own.claim(self.folder.unused_name(f"roster_{timestamp}"))
        )

    @contextmanager
    def publishing(self, timestamp: str, **metadata) -> Iterator[Release]:
        """Yield a draft release to write to. On success, publish it and retire earlier releases.

        Its name is then written to ``CURRENT``, for users and tools that browse the folder.
        """
        release = self.draft(timestamp)
        yield release
        release.finish(**metadata)
        for name in self._live():
            if name != release.name:
                (self.folder / name).create_text(_RETIRED, release.name)
        self.point_at(release)

    def point_at(self, release: Release) -> None:
        text = f"{release.name}\n"
        if not self.folder.exists(_POINTER) or self.folder.read_text(_POINTER) != text:
            with self.folder.text_writer(_POINTER, anew=True) as write:
                write(text)

    def current(self) -> Release | None:
        """Return the latest active release by name, regardless of file modification times."""
        names = self._live()
        return Release(self.folder, max(names)) if names else None

    def snapshot(self) -> DataFrame:
        """Return the current snapshot with its ``stamp``, or no rows if nothing is published."""
        release = self.current()
        if release is None:
            return empty_dataframe(self.folder.spark, ddl((*GOLD_COLUMNS, "stamp")))
        return release.snapshot().withColumn("stamp", F.lit(release.stamp))

    def retired_paths(self) -> list[str]:
        """List the paths of retired and unpublished releases."""
        return list(map(self.folder.join, self._unused()))

    def reclaim(self) -> int:
        """Delete unused releases written by this instance and return the bytes freed."""
        return self._own.free(self._unused())

    def releases(self) -> list[Release]:
        """List all releases in storage: current, retired and unpublished."""
        names = filter(_RELEASE_NAME.fullmatch, self.folder.glob("roster_*"))
        return [Release(self.folder, name) for name in names]

    def _unused(self) -> list[str]:
        return sorted({release.name for release in self.releases()} - self._live())

    def _live(self) -> set[str]:
        published = set(filter(_RELEASE_NAME.fullmatch, self.folder.marked(_PUBLISHED)))
        return published - set(self.folder.marked(_RETIRED))
