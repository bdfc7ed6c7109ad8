"""Versioned Parquet tables with atomic commits.

Spark's overwrite modes delete the old files before the new ones are in place, so a job that fails
midway loses rows, and Bronze may hold the only copy. Instead, each write goes to a new folder,
``load=<id>/anio=<year>/mes=<month>``, and is committed once a small version file lists it. A table
supports a single writer and any number of concurrent readers.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.schema import PERIOD
from rosterlake.session import use_bulk_settings
from rosterlake.sources.folder import Folder, OwnedFolders, escape_glob
from rosterlake.sources.scratch import empty_dataframe

Period = tuple[int, int]
Transform = Callable[[DataFrame], DataFrame]

# Compact the smaller folders of a period, or of an unpartitioned table, once it has this many.
MAX_PARTS = 64


def period_of(part: str) -> Period:
    year, month = re.search(r"anio=(-?\d+)/mes=(-?\d+)", part).groups()
    return int(year), int(month)


@dataclass(frozen=True)
class Version:
    """A table version: its data folders and the lineage metadata recorded by the writer."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    @property
    def periods(self) -> set[Period]:
        return set(map(period_of, self.parts))

    def parts_of(self, periods: Collection[Period] | None) -> list[str]:
        return [
            part for part in self.parts if periods is None or period_of(part) in periods
        ]


class Layer:
    """A versioned table, partitioned by period unless ``by_period`` is false.

    ``tidy`` is applied during compaction and may drop obsolete rows.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        by_period: bool = True,
        tidy: Transform = lambda df: df,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.by_period = by_period
        self._tidy = tidy
        self._versions = folder / "_versions"
        self._own = OwnedFolders(folder)

    def version(self) -> Version:
        """Return the current version, or version 0 if the table has never been written."""
        names = self._versions.glob("*.json")
        return (
            Version(**json.loads(self._versions.read_text(names[-1])))
            if names
            else Version()
        )

    def require(self) -> Version:
        """Return the current version, raising ``FileNotFoundError`` if the table doesn't exist."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        return version

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the table, or only ``periods``, pruning other partitions before file listing."""
        return self.read_parts(self.version().parts_of(periods)).drop("part")

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        """Read the given folders, adding each row's source folder as the ``part`` column."""
        empty_df = empty_dataframe(self.folder.spark, f"{self.schema}, part string")
        if not parts:
            return empty_df
        df = (
            self.folder.spark.read.schema(f"{self.schema}, load string")
            .option("basePath", self.folder.path)
            .parquet(*(escape_glob(self.folder.join(part)) for part in parts))
        )
        partition_cols = ("load", *PERIOD) if self.by_period else ("load",)
        part = F.concat_ws(
            "/", *(F.concat(F.lit(f"{name}="), name) for name in partition_cols)
        )
        return df.withColumn("part", part).select(*empty_df.columns)

    def append(self, df: DataFrame, **metadata) -> None:
        self.swap(self.version(), (), df, metadata)

    def replace(
        self, df: DataFrame, periods: Collection[Period] | None = None, **metadata
    ) -> None:
        """Overwrite ``periods``, or the whole table, with ``df``. A period may end up empty."""
        base_version = self.version()
        self.swap(base_version, base_version.parts_of(periods), df, metadata)

    def _crowded(self, parts: Collection[str]) -> set[str]:
        """Select the folders to compact. A folder larger than all smaller ones combined is skipped,
        so a row is rewritten only when its folder at least doubles in size."""
        parts_by_period = defaultdict(list)
        to_compact = set()
        for part in parts:
            parts_by_period[part.partition("/")[2]].append(part)
        for folders in parts_by_period.values():
            if len(folders) >= MAX_PARTS:
                sizes = sorted((self.folder.size(part), part) for part in folders)
                while len(sizes) > 2 and 2 * sizes[-1][0] > sum(
                    size for size, _ in sizes
                ):
                    sizes.pop()
                to_compact.update(part for _, part in sizes)
        return to_compact

    def _write(self, load: str, df: DataFrame) -> list[str]:
        """Append ``df`` to an uncommitted load and return all of the load's folders."""
        partition_cols = PERIOD if self.by_period else None
        with use_bulk_settings(df.sparkSession):
            df.write.parquet(
                self.folder.join(load), mode="append", partitionBy=partition_cols
            )
        return self.folder.glob(f"{load}/anio=*/mes=*") if self.by_period else [load]

    def swap(
        self,
        base_version: Version,
        old_parts: Iterable[str],
        df: DataFrame,
        metadata: Mapping,
        derive_extra_rows: Transform | None = None,
    ) -> None:
        """Commit the version after ``base_version``, replacing ``old_parts`` with ``df``.

        ``derive_extra_rows`` receives the written data and returns rows to add to the same commit.
        """
        retained_parts = {*base_version.parts} - {*old_parts}
        if to_compact := self._crowded(retained_parts):
            compacted_df = self._tidy(self.read_parts(to_compact).drop("part"))
            df = df.unionByName(
                compacted_df.hint("rebalance", *(PERIOD if self.by_period else ()))
            )
        load = self._own.claim(
            f"load=v{base_version.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        )
        new_parts = self._write(load, df)
        if derive_extra_rows:
            new_parts = self._write(load, derive_extra_rows(self.read_parts(new_parts)))
        version = Version(
            base_version.number + 1,
            sorted(retained_parts - to_compact | {*new_parts}),
            dict(metadata),
        )
        self._versions.create_text(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )

    def _unused(self) -> list[str]:
        active_parts = set(self.version().parts)
        active_loads = {part.split("/")[0] for part in active_parts}
        unused_loads = [
            load for load in self.folder.glob("load=*") if load not in active_loads
        ]
        return unused_loads + [
            part
            for part in self.folder.glob("load=*/anio=*/mes=*")
            if part not in active_parts and part.split("/")[0] in active_loads
        ]

    def retired_paths(self) -> list[str]:
        """List the replaced or uncommitted folders that the current version doesn't reference."""
        return list(map(self.folder.join, self._unused()))

    def reclaim(self) -> int:
        """Delete unreferenced folders written by this instance and return the bytes freed."""
        return self._own.free(self._unused())
