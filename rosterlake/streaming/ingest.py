"""Streaming ingestion of roster files into Bronze and Silver."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.deliveries import OK, SUPERSEDED, Delivery
from rosterlake.plans.bronze import ingest_delivery
from rosterlake.plans.lake import Lake
from rosterlake.plans.silver import refresh_silver
from rosterlake.rules import Rules, RunContext
from rosterlake.schema import FILE_KEY, ddl
from rosterlake.sources.folder import Folder, escape_glob
from rosterlake.sources.inbox import ROSTER_SUFFIX, TextInbox, in_hidden_folder
from rosterlake.sources.layer import Layer
from rosterlake.sources.scratch import materialize
from rosterlake.streaming.job import StreamJob

_JOB_ID = "job_id"


class InboxIngest(StreamJob):
    """Ingests each new file in a watched folder exactly once. The result lists the ingested files.

    Files must be added atomically. In-place edits are not detected; use the batch run for those.
    Multiple jobs may write to the same lake, one at a time.
    """

    schema = ddl(("file_path", *FILE_KEY, "verdict"))

    def __init__(
        self,
        folder: Folder,
        inbox: TextInbox,
        lake: Lake,
        rules: Rules | None = None,
        clock: Callable[[], RunContext] = RunContext,
    ) -> None:
        super().__init__(folder)
        self.inbox = inbox
        self.lake = lake
        self.rules = rules
        self.clock = clock
        self._claims = Layer(folder / "claims", "file_path string", by_period=False)
        if not folder.exists(_JOB_ID):
            folder.create_text(_JOB_ID, uuid.uuid4().hex)
        self._job_id = folder.read_text(_JOB_ID)

    def arrivals(self, files_per_batch: int = 10_000) -> DataFrame:
        """Return the stream of new files to pass to :meth:`start`, regardless of modification time.

        Only paths are streamed. The files are then read in splits, like any other delivery. Spark's
        file source skips zero-byte files and hidden folders, so every batch also lists the inbox.
        A null path is emitted on each trigger to guarantee that a batch runs.
        """
        spark = self.folder.spark
        files = (
            spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length long, content binary"
            )
            .options(recursiveFileLookup=True, pathGlobFilter=f"*{ROSTER_SUFFIX}")
            .options(maxFilesPerTrigger=files_per_batch, maxFileAge="100000d")
            .load(escape_glob(self.inbox.folder.path))
            .select(
                self.inbox.relative_path(F.col("_metadata.file_path")).alias(
                    "file_path"
                )
            )
        )
        heartbeat = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        return files.union(heartbeat.select(F.lit(None).cast("string")))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def read(self) -> DataFrame:
        return self.table.read().filter(F.col("verdict") == OK).drop("verdict")

    def _claim(self, batch: DataFrame, batch_id: int, inbox: TextInbox) -> bool:
        """Persist the batch's file list so replays are deterministic. Return False if empty."""
        if self._claims.version().notes.get("batch_id") == batch_id:
            return True
        skipped_by_stream = (F.col("size_bytes") == 0) | in_hidden_folder(
            F.col("file_path")
        )
        paths = (
            batch.dropna()
            .union(inbox.listing().filter(skipped_by_stream).select("file_path"))
            .distinct()
        )
        new_paths = materialize(
            paths.join(self.table.read(), "file_path", "left_anti"), "arrived"
        )
        if new_paths.isEmpty():
            return False
        self._claims.replace(new_paths, batch_id=batch_id)
        self._claims.reclaim()
        return True

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        run, inbox = self.clock(), self.inbox.afresh()
        if not self._claim(batch, batch_id, inbox):
            return
        claimed = self._claims.read()
        validated = Delivery.check(
            inbox.narrowed_to(claimed), run.started_at.year, claimed
        )
        ingested = (
            self.read().groupBy(*FILE_KEY).agg(F.max("file_path").alias("landed_path"))
        )
        is_superseded = (F.col("verdict") == OK) & (
            F.col("landed_path") > F.col("file_path")
        )
        files = validated.files.join(ingested, list(FILE_KEY), "left").withColumn(
            "verdict", F.when(is_superseded, SUPERSEDED).otherwise(F.col("verdict"))
        )
        delivery = Delivery(validated.inbox, materialize(files, "verdicts"))
        ingest_delivery(
            self.lake, delivery, run, f"stream-{self._job_id}-{batch_id:08d}"
        )
        refresh_silver(self.lake, self.rules)
        processed_files = delivery.files.select("file_path", *FILE_KEY, "verdict")
        self.table.append(processed_files, batch_id=batch_id)
