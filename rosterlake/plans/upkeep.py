"""Lake maintenance jobs: moving misfiled deliveries and erasing personal data.

Each job updates Bronze in a single commit and then refreshes the downstream layers. Rerun the job
to recover from a failure.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.periods import period_label, parse_period_label
from rosterlake.operators.calendar import collect_periods
from rosterlake.operators.enrich import AllowList
from rosterlake.operators.skew import lookup_join
from rosterlake.plans.erasure import erase_from_bronze
from rosterlake.plans.lake import Lake
from rosterlake.plans.run import refresh_layers
from rosterlake.quality.files import find_misfiled_files
from rosterlake.rules import RunContext
from rosterlake.schema import FILE_KEY, PERIOD
from rosterlake.sources.scratch import materialize, working_tables

log = logging.getLogger(__name__)

MOVED = "moved"


def _plan_moves(lake: Lake) -> DataFrame:
    """Return the ``target`` period and ``outcome`` for each file stored under an invalid month."""
    periods = lake.bronze.require().periods
    misfiled_rows = lake.bronze.read(
        {(year, month) for year, month in periods if not 1 <= month <= 12}
    )
    targets = find_misfiled_files(misfiled_rows, lake.rules()).withColumnRenamed(
        "suggested_periodo", "target"
    )
    files = (
        misfiled_rows.select(*FILE_KEY).distinct().join(targets, list(FILE_KEY), "left")
    )
    files = materialize(files, "stray-files")
    existing_files = (
        lake.bronze.read(
            collect_periods(files.withColumns(parse_period_label("target")))
        )
        .groupBy(period_label().alias("target"), "source_file")
        .agg(F.lit(True).alias("taken"))
    )
    outcome = (
        F.when(F.col("target").isNull(), "no_target")
        .when(F.col("taken"), "name_taken")
        .when(
            F.count("*").over(Window.partitionBy("target", "source_file")) > 1,
            "rival_stray",
        )
        .otherwise(MOVED)
    )
    return files.join(existing_files, ["target", "source_file"], "left").select(
        *FILE_KEY, "target", outcome.alias("outcome")
    )


@working_tables()
def refile_strays(lake: Lake, allow_list: AllowList, run: RunContext) -> DataFrame:
    """Move files with an invalid month to the period containing most of their cut-off dates.

    Invalid months come from misnamed folders. A file is skipped if no month has a majority or its
    name would collide in the target period. Returns the saved report of each file's ``target`` and
    ``outcome``. Unaffected periods are not rewritten.
    """
    snapshot = lake.bronze.require()
    plan = materialize(_plan_moves(lake), "moves")
    report = lake.refilings.add(f"refile_{run.long_stamp}", plan)
    moves = plan.filter(F.col("outcome") == MOVED).drop("outcome")
    if stale_parts := snapshot.parts_of(collect_periods(moves)):
        rows = lookup_join(lake.bronze.read_parts(stale_parts), moves, FILE_KEY, "left")
        target_period = parse_period_label("target")
        rows = rows.withColumns(
            {name: F.coalesce(target_period[name], name) for name in PERIOD}
        )
        lake.bronze.swap(
            snapshot, stale_parts, rows.drop("part", "target"), snapshot.notes
        )
    refresh_layers(lake, allow_list, run)
    return lake.refilings.read(report)


def erase_persons(
    lake: Lake, requests: DataFrame, allow_list: AllowList, run: RunContext
) -> DataFrame:
    """Erase the requested ``id_pcte`` values from every layer and export.

    Returns the number of raw rows erased per period. Superseded files written by this job are
    deleted. Those from earlier jobs still contain the erased rows until the storage owner deletes
    :meth:`Lake.retired_paths`; a warning is logged if any remain.
    """
    erased_counts = erase_from_bronze(lake, requests)
    refresh_layers(lake, allow_list, run)
    lake.reclaim()
    if retired_paths := lake.retired_paths():
        log.warning(
            "The erasure is incomplete until %d retired folders are deleted",
            len(retired_paths),
        )
    return erased_counts
