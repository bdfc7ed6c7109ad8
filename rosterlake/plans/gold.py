"""The Gold job: deduplicate Silver, and publish snapshot, quarantine and yearly cuts together."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.periods import in_periods
from rosterlake.operators.dedup import (
    duplicates,
    filter_first_ranked,
    rank_distinct_rows,
    split_duplicate_candidates,
)
from rosterlake.operators.enrich import AllowList, enrich, is_in_scope
from rosterlake.plans.lake import Lake
from rosterlake.rules import DEFAULT_RULES, Rules, RunContext
from rosterlake.schema import GOLD_COLUMNS, QUARANTINE_COLUMNS, SILVER_COLUMNS
from rosterlake.session import use_bulk_settings, together
from rosterlake.sources.layer import period_of
from rosterlake.sources.releases import Release
from rosterlake.sources.scratch import materialize, working_tables

log = logging.getLogger(__name__)


def filter_yearly_cut(gold: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rows of the cut month, filtering on the period rather than the cut-off date."""
    return gold.filter(F.col("mes") == rules.cut_month)


def _read_published_cut(release: Release, rules: Rules) -> DataFrame:
    """Read a release's cut rows, falling back to its snapshot if cut files are missing."""
    stored_cut = release.cuts()
    snapshot_cut = filter_yearly_cut(release.snapshot(), rules)
    return stored_cut if stored_cut.count() == snapshot_cut.count() else snapshot_cut


def write_quarantine(release: Release, quarantine: DataFrame) -> None:
    """Write the quarantined rows, if any. Duplicates log a warning but don't fail the job."""
    if quarantine.isEmpty():
        log.info("No duplicate rows")
    else:
        release.write_quarantine(quarantine)
        log.warning("Quarantined %d duplicate rows", release.quarantine().count())


def export_cuts(release: Release, cut: DataFrame, sheets: bool = True) -> None:
    """Write each year's cut as Parquet and, if ``sheets`` is set, as CSV for spreadsheet users."""
    if cut.isEmpty():
        log.warning("No year has rows in the cut month; no cut is written")
        return
    release.write_cuts(cut)
    if sheets:
        release.write_sheets()


def write_release(
    release: Release,
    silver: DataFrame,
    allowed: AllowList,
    rules: Rules = DEFAULT_RULES,
    reused_outputs: tuple[DataFrame, DataFrame, DataFrame] | None = None,
) -> None:
    """Rank the duplicate candidates in ``silver`` once, and write all of a release's outputs.

    ``reused_outputs`` holds the Gold, quarantine and cut rows of other periods, republished as is.
    """
    unique, candidates = split_duplicate_candidates(silver)
    ranked = materialize(rank_distinct_rows(candidates), "ranked")
    deduplicated = unique.select(*SILVER_COLUMNS).union(
        filter_first_ranked(ranked).select(*SILVER_COLUMNS)
    )
    gold = enrich(deduplicated, allowed, rules).filter(is_in_scope())
    quarantine = enrich(duplicates(ranked), allowed, rules)
    cut = filter_yearly_cut(gold, rules)
    if reused_outputs:
        gold = gold.select(*GOLD_COLUMNS).unionByName(reused_outputs[0])
        quarantine = quarantine.select(*QUARANTINE_COLUMNS).unionByName(
            reused_outputs[1]
        )
        cut = cut.select(*GOLD_COLUMNS).unionByName(reused_outputs[2])
    together(
        silver.sparkSession,
        lambda: release.write_snapshot(gold),
        lambda: write_quarantine(release, quarantine),
        lambda: export_cuts(release, cut),
        lambda: release.write_allow_list(allowed.names()),
    )


@working_tables()
def refresh_gold(
    lake: Lake,
    allowed: AllowList,
    run: RunContext,
    rules: Rules | None = None,
    rebuild: bool = False,
) -> bool:
    """Publish a new release if Silver, the allow-list or the rules changed; else return False.

    Duplicates never span periods, so if the rules are unchanged only changed periods are reranked.
    """
    silver_version = lake.silver.require()
    rules = rules or lake.rules()
    settings = {
        "allowed": allowed.digest,
        "genders": dict(rules.genders),
        "cut": rules.cut_month,
    }
    metadata = {"parts": silver_version.parts, "rules": settings}
    prev_release = None if rebuild else lake.gold.current()
    prev_metadata = prev_release.notes() if prev_release else {}
    if prev_metadata == metadata:
        lake.gold.point_at(prev_release)
        return False
    changed_periods = reused_outputs = None
    if prev_metadata.get("rules") == settings:
        changed_periods = {
            period_of(part)
            for part in set(prev_metadata["parts"]) ^ set(silver_version.parts)
        }
        is_unchanged = ~in_periods(changed_periods)
        outputs = (
            prev_release.snapshot(),
            prev_release.quarantine(),
            _read_published_cut(prev_release, rules),
        )
        reused_outputs = tuple(output.filter(is_unchanged) for output in outputs)
    silver = lake.silver.read_parts(silver_version.parts_of(changed_periods))
    with use_bulk_settings(lake.spark), lake.gold.publishing(
        run.stamp, **metadata
    ) as release:
        write_release(release, silver, allowed, rules, reused_outputs)
    log.info("Published %s", release.folder.path)
    return True
