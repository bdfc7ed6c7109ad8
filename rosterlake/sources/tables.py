"""Input tables for the predefined queries, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.schema import ARCHIVE_SCHEMA, LISTING_COLUMNS, MANIFEST_COLUMNS, ddl
from rosterlake.sources.folder import Folder, escape_glob

TABLE_SCHEMAS = {
    "bronze_roster": ARCHIVE_SCHEMA,
    "inbox_files": f"file_id bigint, {ddl(LISTING_COLUMNS)}",
    "inbox_lines": "file_id bigint, line_no bigint, line_text string",
    "seen_files": ddl(LISTING_COLUMNS),
    "ingest_log": ddl(MANIFEST_COLUMNS),
    "allowed_centres": "nombre_centro string, added_on date",
    "id_reviews": (
        "review_id bigint, id_a string, id_b string, opened_at timestamp_ntz, same_person boolean"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob(table_path(folder, name))
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read raw roster Parquet from any writer, merging schemas across files and partitions."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"There is no Bronze archive at {path}")
    return spark.read.option("mergeSchema", True).parquet(escape_glob(path))
