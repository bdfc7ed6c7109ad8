"""Anomaly detection for well-formed deliveries whose content differs from the archived files.

Each file is profiled by the share of its rows that match each of several boolean *signals*. Swapped
columns produce invalid text and dates, and a population shift changes the age, gender and tier
distributions. The archive provides each signal's baseline share and its overdispersion across
files. A new file's score is its largest deviation from these baselines, in standard deviations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.demographics import age_at_cutoff
from rosterlake.functions.identity import has_valid_check_digit, person_id
from rosterlake.functions.text import map_lookup
from rosterlake.operators.conform import conform, has_id
from rosterlake.operators.deliveries import Delivery
from rosterlake.rules import DEFAULT_RULES, FEMALE, Rules
from rosterlake.schema import ACCEPTED, FILE_KEY, REJECTED, TIERS

SUSPECT_SCORE_THRESHOLD = 5.0


def _signals(rules: Rules) -> dict[str, Column]:
    """Return the boolean signal expressions by name.

    Value checks are null for rows that lack the value, so a missing column is flagged only once.
    """
    birth_date = F.col("fecha_nacimiento")
    cutoff = F.col("fecha_corte")
    centre_name, centre_code, status, gender, tier = (
        F.nullif(field, F.lit(""))
        for field in (
            "nombre_centro",
            "cod_centro",
            "aceptado_rechazado",
            "genero",
            "tramo",
        )
    )
    age = age_at_cutoff(birth_date, cutoff)
    known_tier = F.when(tier.isin(*TIERS), tier)
    return {
        "blank_id": ~has_id(),
        "wrong_check_digit": F.when(has_id(), ~has_valid_check_digit("id_pcte")),
        "no_birth_date": birth_date.isNull(),
        "no_cutoff": cutoff.isNull(),
        "no_centre_name": centre_name.isNull(),
        "no_gender": gender.isNull(),
        "no_tier": tier.isNull(),
        "cutoff_not_at_month_end": cutoff.cast("date") != F.last_day(cutoff),
        "born_after_cutoff": birth_date > cutoff,
        "centre_name_without_letters": ~centre_name.rlike(r"\p{L}"),
        "centre_code_not_a_number": ~centre_code.rlike(r"\A\d+\z"),
        "unknown_status": ~status.isin(ACCEPTED, REJECTED),
        "unknown_gender": ~gender.isin(list(rules.genders)),
        "unknown_tier": ~tier.isin(*TIERS),
        "rejected": status == REJECTED,
        "female": map_lookup(rules.genders, gender) == FEMALE,
        "under_20": age.between(0, 19),
        "from_65": age >= 65,
        **{f"tier_{letter.lower()}": known_tier == letter for letter in TIERS},
    }


def compute_signal_shares(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the number of applicable ``rows`` and matching ``share`` per file and ``signal``."""
    signals = _signals(rules)
    count_exprs = (
        F.struct(F.count(name).alias("rows"), F.count_if(name).alias("shown")).alias(
            name
        )
        for name in signals
    )
    return (
        conform(bronze, rules)
        .withColumn("id_pcte", person_id())
        .select(
            *FILE_KEY, *(condition.alias(name) for name, condition in signals.items())
        )
        .groupBy(*FILE_KEY)
        .agg(*count_exprs)
        .unpivot(list(FILE_KEY), list(signals), "signal", "tally")
        .select(*FILE_KEY, "signal", "tally.*")
        .filter(F.col("rows") > 0)
        .withColumn("share", F.col("shown") / F.col("rows"))
    )


def fit_signal_baselines(archived_shares: DataFrame) -> DataFrame:
    """Estimate each signal's baseline share (``usual``) and within-file ``correlation``.

    Fits a beta-binomial model by the method of moments. Weighting files by row count captures the
    dispersion among large files. Weighting them equally also captures small files, but is so noisy
    that only the excess over three standard errors counts. The larger of the two estimates is used.
    """
    n_rows = F.col("rows").cast("double")
    share = F.col("share")
    n_files = F.count("*")
    baseline = (F.sum("shown") + 0.5) / (F.sum(n_rows) + 1)

    def compute_dispersion(weight: Column) -> Column:
        partial_sum = F.sum(weight * share**2) - 2 * baseline * F.sum(weight * share)
        return (partial_sum + baseline**2 * F.sum(weight)) / (baseline * (1 - baseline))

    row_weighted = F.try_divide(
        compute_dispersion(n_rows) - n_files + 1,
        F.sum(n_rows) - F.sum(n_rows**2) / F.sum(n_rows),
    )
    unweighted = (
        compute_dispersion(F.lit(1.0))
        - F.sum(1 / n_rows)
        - 3 * F.sqrt(F.sum(2 / n_rows**2))
    ) / n_files
    correlation = F.least(F.greatest(row_weighted, unweighted, F.lit(0.0)), F.lit(1.0))
    return archived_shares.groupBy("signal").agg(
        baseline.alias("usual"), correlation.alias("correlation")
    )


def score_deliveries(
    bronze: DataFrame, delivery: Delivery, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the anomaly ``score``, top signal and ``is_suspect`` per non-empty accepted file."""
    share = F.col("share")
    baseline = F.col("usual")
    n_rows = F.col("rows")

    def compute_kl_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    kl_divergence = F.greatest(
        compute_kl_term(share, baseline) + compute_kl_term(1 - share, 1 - baseline),
        F.lit(0.0),
    )
    effective_sample_size = n_rows / (1 + (n_rows - 1) * F.col("correlation"))
    score = F.coalesce(F.sqrt(2 * effective_sample_size * kl_divergence), F.lit(0.0))
    signal_baselines = F.broadcast(
        fit_signal_baselines(compute_signal_shares(bronze, rules))
    )
    return (
        compute_signal_shares(delivery.bronze_rows(), rules)
        .join(signal_baselines, "signal", "left")
        .groupBy(*FILE_KEY)
        .agg(
            F.max(F.struct(score.alias("score"), "signal", "share", "usual")).alias(
                "worst"
            )
        )
        .join(delivery.accepted(), list(FILE_KEY))
        .select(
            "file_path",
            "records",
            "worst.score",
            "worst.signal",
            F.col("worst.share").alias("observed_share"),
            F.col("worst.usual").alias("usual_share"),
            (F.col("worst.score") >= SUSPECT_SCORE_THRESHOLD).alias("is_suspect"),
        )
    )
