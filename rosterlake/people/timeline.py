"""One record per person and month: the base for all longitudinal analysis.

Even a placeholder id with many Gold rows has only one record per month here, so window partitions
by person are small by construction.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterlake.functions.periods import is_calendar_month, month_label, month_number
from rosterlake.functions.text import map_lookup
from rosterlake.operators.calendar import month_array
from rosterlake.operators.dedup import survivor_order
from rosterlake.operators.enrich import filter_nonempty_ids
from rosterlake.operators.sieve import split_repeated
from rosterlake.operators.skew import ROWS_PER_TASK
from rosterlake.schema import PERIOD
from rosterlake.sources.scratch import materialize_compact

PERSON_ATTRIBUTES = (
    "nombre_centro",
    "aceptado_rechazado",
    "tramo",
    "fecha_nacimiento",
    "genero_normalizado",
    "edad_en_fecha_corte",
)
_KEY = ("id_pcte", *PERIOD)
BLOCK_MONTHS = 60


def _split_unique_records(gold: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split Gold into rows known to be unique per person and month, and duplicate candidates."""
    records = filter_nonempty_ids(gold).filter(is_calendar_month()).drop("row_hash")
    unique, candidates = split_repeated(records, F.xxhash64(*_KEY))
    return unique.select(*_KEY, *PERSON_ATTRIBUTES), materialize_compact(
        candidates, "listings"
    )


def _deduplicate_person_months(records: DataFrame) -> DataFrame:
    """Keep the first row per person and month, in survivor order.

    Spark runs this as a window group limit, applied in each task before the shuffle. The key is
    prefixed with its hash because Spark sorts by a key's first eight bytes, which adjacent ids share.
    """
    window = Window.partitionBy(F.xxhash64(*_KEY), *_KEY).orderBy(*survivor_order())
    return (
        records.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") == 1)
        .select(*_KEY, *PERSON_ATTRIBUTES)
    )


def get_monthly_records(gold: DataFrame) -> DataFrame:
    """Return the attributes of each person's first Gold row per month, in survivor order."""
    unique, candidates = _split_unique_records(gold)
    return unique.unionByName(_deduplicate_person_months(candidates))


def get_monthly_records_with_counts(gold: DataFrame) -> DataFrame:
    """Return :func:`get_monthly_records` with each record's source row count in ``gold_rows``."""
    unique, candidates = _split_unique_records(gold)
    counts = candidates.groupBy(*_KEY).agg(F.count("*").alias("gold_rows"))
    deduplicated = _deduplicate_person_months(candidates).join(counts, list(_KEY))
    return unique.withColumn("gold_rows", F.lit(1).cast("long")).unionByName(
        deduplicated
    )


def person_step_window() -> WindowSpec:
    return Window.partitionBy("id_pcte").orderBy("step")


def with_adjacent_centres(df: DataFrame, end_col: str = "step") -> DataFrame:
    """Add the person's centre at the previous and next ``step``, or null if they are absent then.

    ``arrival`` and ``departure`` classify the transitions into and out of this step. For rows that
    span several steps, ``end_col`` names the column holding the last one.
    """
    step = F.col("step")
    end_step = F.col(end_col)
    centre = F.col("nombre_centro")
    prev_end = F.lag(end_step).over(person_step_window())
    next_start = F.lead(step).over(person_step_window())
    prev_centre = F.col("centre_before")
    next_centre = F.col("centre_after")
    arrival = (
        F.when(F.col("is_first"), "joined")
        .when(prev_centre.isNull(), "returned")
        .when(prev_centre != centre, "moved")
        .otherwise("stayed")
    )
    departure = (
        F.when(next_centre.isNull(), "left")
        .when(next_centre != centre, "moved")
        .otherwise("stayed")
    )
    return df.withColumns(
        {
            "is_first": prev_end.isNull(),
            "centre_before": F.when(
                prev_end == step - 1, F.lag(centre).over(person_step_window())
            ),
            "centre_after": F.when(
                next_start == end_step + 1, F.lead(centre).over(person_step_window())
            ),
        }
    ).withColumns({"arrival": arrival, "departure": departure})


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def _trailing_zeros_mask(bits: Column) -> Column:
    """Return a mask of the bits below the lowest set bit, or all ones if no bit is set."""
    return bits.bitwiseAND(-bits) - 1


def _explode_months(presence: DataFrame) -> DataFrame:
    """Return one row per set bit, with its offset in the block (``place``) and its ``month``."""
    bits = F.col("bits")
    offsets = F.sequence(
        F.bit_count(_trailing_zeros_mask(bits)), F.length(F.bin(bits)) - 1
    )
    return (
        presence.withColumn("place", F.explode(offsets))
        .filter(F.bit_get(bits, "place") == 1)
        .withColumn("month", F.col("block") + F.col("place"))
    )


def _explode_spells(presence: DataFrame, month_mask: Column, step: Column) -> DataFrame:
    """Return one row per spell: a run of set bits, ignoring months outside ``month_mask``.

    ``step`` gives the index of a spell's first ``month``. A spell starts where the person was absent
    in the previous month of the mask, so the earlier absence bits exceed the earlier presence bits.
    """
    bits, offset = F.col("bits"), F.col("place")
    absent_bits = month_mask.bitwiseXOR(bits)
    lower_mask = _bit_mask(offset) - 1
    upper_mask = -_bit_mask(offset)
    spell_bits = bits.bitwiseAND(upper_mask).bitwiseAND(
        _trailing_zeros_mask(absent_bits.bitwiseAND(upper_mask))
    )
    return (
        _explode_months(presence)
        .filter(absent_bits.bitwiseAND(lower_mask) >= bits.bitwiseAND(lower_mask))
        .withColumn("step", step)
        .withColumn("until", F.col("step") + F.bit_count(spell_bits) - 1)
        .drop("block", "bits", "place")
    )


@dataclass(frozen=True)
class Timeline:
    """Monthly records whose ``step`` indexes the *roster months*, the months that have any record.

    A month with no deliveries gets no step, so it doesn't count as everyone leaving and returning.

    Attributes rarely change, so ``presence`` packs a person's identical records into one row per
    ``block`` of months, with a month bitmap in ``bits``. It is unpacked only after the shuffle by
    person.
    """

    presence: DataFrame
    months: list[int]

    @classmethod
    def of(cls, records: DataFrame, *attributes: str) -> "Timeline":
        """Build a timeline of the centre and ``attributes`` from :func:`get_monthly_records`."""
        offset = F.pmod(month_number(), F.lit(BLOCK_MONTHS))
        group_cols = (
            "id_pcte",
            "nombre_centro",
            *attributes,
            (month_number() - offset).alias("block"),
        )
        packed = records.groupBy(*group_cols).agg(
            F.bit_or(_bit_mask(offset)).alias("bits")
        )
        presence = materialize_compact(packed, "timeline")
        rows_per_month = dict(
            _explode_months(presence).groupBy("month").count().collect()
        )
        parallelism = records.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, sum(rows_per_month.values()) // ROWS_PER_TASK + 1
        )
        return cls(
            presence.repartition(num_partitions, "id_pcte"), sorted(rows_per_month)
        )

    @property
    def rows(self) -> DataFrame:
        """One row per person and ``month``, with its ``step``."""
        return (
            _explode_months(self.presence)
            .withColumn("step", self._step)
            .drop("block", "bits", "place")
        )

    @property
    def stays(self) -> DataFrame:
        """One row per spell of roster months with unchanged attributes, from ``step`` to ``until``.

        A spell that crosses a block boundary is split into contiguous rows.
        """
        month_masks = Counter()
        for month in self.months:
            month_masks[month - month % BLOCK_MONTHS] += 1 << month % BLOCK_MONTHS
        return _explode_spells(
            self.presence,
            map_lookup(month_masks, F.col("block")).cast("long"),
            self._step,
        )

    @property
    def calendar_stays(self) -> DataFrame:
        """:attr:`stays` with every calendar month as a step, including those with no deliveries."""
        return _explode_spells(
            self.presence, F.lit((1 << BLOCK_MONTHS) - 1), F.col("month")
        )

    @property
    def _step(self) -> Column:
        return F.array_position(month_array(self.months), F.col("month")) - 1

    @property
    def last_step(self) -> int:
        return len(self.months) - 1

    def month_at(self, step: Column) -> Column:
        return F.get(month_array(self.months), step.cast("int"))

    def label_at(self, step: Column) -> Column:
        return month_label(self.month_at(step))
