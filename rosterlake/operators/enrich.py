"""Enrich Silver with derived Gold columns, including a scope flag based on an allow-list."""

from collections.abc import Iterable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.demographics import age_at_cutoff, age_band, normalize_gender
from rosterlake.functions.general import reusable
from rosterlake.functions.identity import person_id
from rosterlake.operators.skew import lookup_join
from rosterlake.rules import DEFAULT_RULES, Rules
from rosterlake.schema import IN_SCOPE, OUT_OF_SCOPE

MAX_INLINE_NAMES = 1_000


def is_in_scope() -> Column:
    return F.col("in_scope") == IN_SCOPE


@reusable
def _scope_flag(*names: str) -> Column:
    return F.when(F.col("nombre_centro").isin(list(names)), IN_SCOPE).otherwise(
        OUT_OF_SCOPE
    )


class AllowList:
    """The centres in scope, matched by exact name. Duplicate names are ignored.

    A list of up to ``inline_names`` entries is inlined in an ``isin``; a longer one is joined.
    """

    def __init__(
        self, centres: DataFrame, inline_names: int = MAX_INLINE_NAMES
    ) -> None:
        self._listed = centres.select("nombre_centro").dropna()
        self._inline_names = inline_names

    @classmethod
    def of(cls, spark: SparkSession, names: Iterable[str]) -> "AllowList":
        column = pa.array(list(names), pa.string())
        return cls(spark.createDataFrame(pa.table({"nombre_centro": column})))

    def names(self) -> DataFrame:
        return self._listed.distinct()

    @cached_property
    def short_list(self) -> list[str] | None:
        """The sorted names, or None if there are too many to inline in a query plan."""
        head = self._listed.limit(self._inline_names + 1).collect()
        return (
            sorted({row[0] for row in head})
            if len(head) <= self._inline_names
            else None
        )

    @cached_property
    def digest(self) -> str:
        """An order-independent hash of the distinct names, for change detection."""
        hash_sum = F.sum(F.xxhash64("nombre_centro").cast("decimal(20)"))
        return str(self.names().agg(hash_sum).first()[0])

    def flag(self, df: DataFrame) -> DataFrame:
        """Add the ``in_scope`` flag based on ``nombre_centro``."""
        if self.short_list is not None:
            return df.withColumn("in_scope", _scope_flag(*self.short_list))
        names = self.names().withColumn("in_scope", F.lit(IN_SCOPE))
        flagged = lookup_join(df, names, ["nombre_centro"], "left")
        return flagged.select(*df.columns, "in_scope").fillna(
            OUT_OF_SCOPE, ["in_scope"]
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose centre is in the allow-list."""
        return self.flag(df).filter(is_in_scope()).drop("in_scope")


@reusable
def _identity_columns(*gender_pairs: tuple[str, str]) -> dict[str, Column]:
    gender = normalize_gender(F.col("genero"), dict(gender_pairs))
    return {"id_pcte": person_id(), "genero_normalizado": gender}


@reusable
def _age_band() -> Column:
    return age_band(F.col("edad_en_fecha_corte"))


def with_identity(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``id_pcte`` and ``genero_normalizado``."""
    return silver.withColumns(_identity_columns(*rules.genders.items()))


def filter_nonempty_ids(df: DataFrame) -> DataFrame:
    """Filter to rows whose person id is non-empty after cleaning."""
    return df.filter(F.col("id_pcte") != "")


def enrich(
    silver: DataFrame, allow_list: AllowList, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the person id, scope flag, normalised gender, age and age band."""
    return (
        allow_list.flag(with_identity(silver, rules))
        .select(*silver.columns, "id_pcte", "in_scope", "genero_normalizado")
        .withColumn(
            "edad_en_fecha_corte", age_at_cutoff("fecha_nacimiento", "fecha_corte")
        )
        .withColumn("grupo_etario", _age_band())
    )
