"""Sources of delivered files: a folder of text files, or tables that hold their lines.

Both expose the same three DataFrames:

- ``listing``: one row per ``file_path``;
- ``lines``: the non-empty lines by ``file_id``, with line endings removed;
- ``shapes``: one row per file (``file_path`` and ``file_id``) and field count (``width``, null for
  malformed quoting), with the count of matching ``lines`` and the number and text of the first.
  For a folder, this also includes the file's ``checksum``, computed in the same scan.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.delimited import field_count, strip_carriage_return
from rosterlake.sources.folder import Folder, escape_glob
from rosterlake.sources.scratch import materialize, empty_dataframe
from rosterlake.sources.sheets import BYTE_ORDER_MARK

ROSTER_SUFFIX = ".txt"

# Above this many files, scan the whole folder instead of passing an explicit list of paths.
MAX_NAMED_FILES = 10_000

_SCHEME_AND_HOST = r"^[^/]*:(//[^/]*)?"
_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"
)


def is_unreadable(path: Column) -> Column:
    """Check whether the file name contains a colon, which prevents Hadoop from opening it."""
    return F.substring_index(path, "/", -1).contains(":")


def in_hidden_folder(path: Column) -> Column:
    """Check for a ``_*`` or ``.*`` parent folder, which Spark skips unless given explicitly."""
    return path.rlike(r"(\A|/)[._][^/]*/")


def arrow_location(folder: Folder) -> tuple[str, str]:
    """Return the folder's PyArrow filesystem URI and its path within that filesystem."""
    fs_uri = re.match(_SCHEME_AND_HOST, folder.path)[0]
    return re.sub("^s3a:", "s3:", fs_uri) + "/", folder.path.removeprefix(fs_uri)


def _list_recursive(folder: Folder) -> DataFrame:
    """List all files and folders under ``folder`` on the executors, parallelized by subfolder."""
    fs_uri, root = arrow_location(folder)

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, prefix = fs.FileSystem.from_uri(fs_uri)
            base = f"{prefix.rstrip('/')}{root}/"
            for batch in batches:
                yield batch
                for name in batch.filter(batch["is_folder"])["file_path"].to_pylist():
                    infos = filesystem.get_file_info(
                        fs.FileSelector(base + name, True, recursive)
                    )
                    columns = [
                        [entry.path[len(base) :] for entry in infos],
                        [entry.type == fs.FileType.Directory for entry in infos],
                        [entry.size for entry in infos],
                        [entry.mtime_ns and entry.mtime_ns // 1000 for entry in infos],
                    ]
                    yield pa.record_batch(columns, batch.schema)

        return entries.mapInArrow(list_partition, _ENTRY_SCHEMA)

    root_entry = F.struct(F.lit(""), F.lit(True), F.lit(None), F.lit(None)).cast(
        f"struct<{_ENTRY_SCHEMA}>"
    )
    top_level = expand_folders(
        folder.spark.range(0, 1, 1, 1).select(F.inline(F.array(root_entry))), False
    )
    num_partitions = folder.spark.sparkContext.defaultParallelism
    return expand_folders(
        top_level.filter(F.col("file_path") != "").repartition(
            num_partitions, "file_path"
        ),
        True,
    )


class TableInbox:
    """An inbox backed by a listing and a table of ``file_id``, ``line_no`` and ``line_text``."""

    def __init__(self, files: DataFrame, lines: DataFrame) -> None:
        self._files = files
        text = F.col("line_text")
        has_bom = (F.col("line_no") == 1) & text.startswith(BYTE_ORDER_MARK)
        without_bom = F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)
        self._lines = (
            lines.withColumn("line", without_bom)
            .withColumn("line", strip_carriage_return(F.col("line")))
            .filter(F.col("line") != "")
        )

    def listing(self) -> DataFrame:
        return self._files.drop("file_id")

    def lines(self) -> DataFrame:
        return self._lines.select("file_id", "line")

    def shapes(self) -> DataFrame:
        return (
            self._lines.groupBy("file_id", field_count(F.col("line")).alias("width"))
            .agg(
                F.count("*").alias("lines"),
                F.min("line_no").alias("first_line_no"),
                F.min_by("line", "line_no").alias("first_line"),
            )
            .join(self._files.select("file_id", "file_path"), "file_id")
        )


class TextInbox:
    """An inbox of all ``*.txt`` files under a folder, optionally limited to ``file_paths``.

    The listing is computed lazily and cached, so create a new instance to refresh it. Files are
    split on line boundaries like any text input, so a large file is read by multiple tasks.
    ``encoding`` must be supported by Spark's ``decode`` and encode a line feed as a single byte.
    When UTF-8 is expected, invalid UTF-8 is treated as a malformed line, not a garbled record.
    """

    def __init__(
        self,
        folder: Folder,
        encoding: str = "UTF-8",
        file_paths: Sequence[str] | None = None,
    ) -> None:
        self.folder = folder
        self.encoding = encoding
        self._only = file_paths

    def afresh(self) -> "TextInbox":
        return TextInbox(self.folder, self.encoding, self._only)

    def narrowed_to(self, files: DataFrame) -> "TextInbox":
        """Return an inbox limited to ``files``, or this one if they exceed ``MAX_NAMED_FILES``."""
        path_rows = files.select("file_path").limit(MAX_NAMED_FILES + 1).collect()
        if len(path_rows) > MAX_NAMED_FILES:
            return self
        return TextInbox(
            self.folder, self.encoding, [row.file_path for row in path_rows]
        )

    def relative_path(self, uri: Column) -> Column:
        """Convert an encoded file URI reported by Spark to a path relative to the folder."""
        encoded = F.regexp_replace(uri, _SCHEME_AND_HOST, "")
        path = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
        return F.substr(
            path, F.lit(len(re.sub(_SCHEME_AND_HOST, "", self.folder.path)) + 2)
        )

    def listing(self) -> DataFrame:
        """Return ``file_path``, ``size_bytes`` and ``modified_at`` (UTC) without opening files."""
        files = self._entries.filter(~F.col("is_folder")).drop("is_folder")
        return (
            files
            if self._only is None
            else files.filter(F.col("file_path").isin(self._only))
        )

    def lines(self) -> DataFrame:
        return self._text.filter(F.col("line") != "").select("file_id", "line")

    def shapes(self) -> DataFrame:
        """Summarize lines by file and field count, deriving line numbers from per-split counts.

        The checksum covers the header and the multiset of lines. These determine the records
        ingested from a file and, unlike its byte stream, can be aggregated per split.
        """
        line = F.col("line")
        line_hash = F.xxhash64(line)
        hash_halves = {
            "high": F.shiftright(line_hash, 32),
            "low": line_hash.bitwiseAND(0xFFFFFFFF),
        }
        width = F.when(line == "", 0).when(F.is_valid_utf8(line), field_count(line))
        split_stats = (
            self._text.withColumn("place", F.monotonically_increasing_id())
            .groupBy("file_id", "split", width.alias("width"))
            .agg(
                F.count("*").alias("lines"),
                F.min("place").alias("place"),
                F.min_by("line", "place").alias("line"),
                *(
                    F.sum(bits).cast("decimal(20)").alias(half)
                    for half, bits in hash_halves.items()
                ),
            )
        )
        split_window = Window.partitionBy("file_id").orderBy("split")
        preceding_lines = F.sum("lines").over(
            split_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        split_start_id = F.min("place").over(split_window.rangeBetween(0, 0))
        line_no = (
            F.coalesce(preceding_lines, F.lit(0)) + F.col("place") - split_start_id + 1
        )
        checksum_aggs = (F.min_by(line_hash, "line_no"), *map(F.sum, hash_halves))
        checksum = F.concat_ws(
            ":", *(agg.over(Window.partitionBy("file_id")) for agg in checksum_aggs)
        )
        return (
            split_stats.withColumn("line_no", line_no)
            .filter(~F.col("width").eqNullSafe(0))
            .withColumn("checksum", checksum)
            .groupBy("file_id", "checksum", "width")
            .agg(
                F.sum("lines").alias("lines"),
                F.min("line_no").alias("first_line_no"),
                F.min_by("line", "line_no").alias("first_line"),
            )
            .withColumn("file_path", self.relative_path(F.col("file_id")))
        )

    @cached_property
    def _entries(self) -> DataFrame:
        """The materialized listing of non-hidden text files and hidden folders."""
        path = F.col("file_path")
        is_hidden = F.substring_index(path, "/", -1).rlike(r"\A[._]")
        is_text = path.endswith(ROSTER_SUFFIX)
        entry_filter = F.when(F.col("is_folder"), is_hidden).otherwise(
            is_text & ~is_hidden
        )
        return materialize(
            _list_recursive(self.folder).filter(entry_filter), "inbox-entries"
        )

    @cached_property
    def _roots(self) -> list[str]:
        """Input paths: the selected files, or the folder plus hidden subfolders Spark would skip."""
        if self._only is not None:
            names = self._only
        elif self.folder.exists():
            names = [
                "",
                *(row.file_path for row in self._entries.filter("is_folder").collect()),
            ]
        else:
            names = []
        return [escape_glob(self.folder.join(name)) for name in names]

    @cached_property
    def _text(self) -> DataFrame:
        """All lines with their file split offset. Spark strips the byte-order mark on read."""
        if not self._roots:
            return empty_dataframe(
                self.folder.spark, "file_id string, split bigint, line string"
            )
        value = F.col("value")
        if self.encoding.upper() != "UTF-8":
            value = F.decode(value.cast("binary"), self.encoding)
        return (
            self.folder.spark.read.options(recursiveFileLookup=True)
            .text(self._roots, lineSep="\n", pathGlobFilter=f"*{ROSTER_SUFFIX}")
            .filter(~is_unreadable(F.col("_metadata.file_name")))
            .select(
                F.col("_metadata.file_path").alias("file_id"),
                F.col("_metadata.file_block_start").alias("split"),
                value.alias("line"),
            )
            .withColumn("line", strip_carriage_return(F.col("line")))
        )


Inbox = TableInbox | TextInbox
