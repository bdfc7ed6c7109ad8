"""DuckDB SQL reference implementations of the individual steps, used to test the Spark jobs."""

from rosterlake.plans import sql as layers
from rosterlake.plans.sql import ENRICHED, FIELD_COLUMNS, SILVER, SOURCE_COLUMNS


def _raw_value_counts_sql(use_date_fields: bool) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT '{field}' AS campo, {layers.raw_field_sql(field)} AS raw_value FROM bronze_roster b"
        for field in SOURCE_COLUMNS
        if field.startswith("fecha") == use_date_fields
    )
    return f"(SELECT campo, raw_value, count(*) AS row_count FROM ({union_sql}) GROUP BY ALL)"


def _mapping_sql(input_cols: str, output_expr: str) -> str:
    return f"SELECT {input_cols}, count(*) AS row_count, {output_expr} FROM {ENRICHED} GROUP BY ALL"


def _audit_stage_sql(stage: str) -> str:
    return f"""SELECT periodo_auditado, etapa, rows_in, rows_out, diff, pct
        FROM ({layers.AUDIT_REPORT}) WHERE etapa = '{stage}'"""


SCAN_DELIMITED = f"SELECT * FROM {layers.LANDED}"

UNION_LAYOUTS = f"""
    SELECT anio, mes, source_file, header_name, nullif(nullif(cell, ''), 'NA') AS raw_value
    FROM (SELECT *, unnest(names) AS header_name, unnest(fields) AS cell FROM {layers.RECORDS})
    WHERE header_name NOT IN {tuple(column.upper() for column in layers.RAW)}"""

_RAW_FIELDS = ", ".join(
    f"{layers.raw_field_sql(field)} AS {field}" for field in SOURCE_COLUMNS
)
RESOLVE_ALIASES = f"SELECT {_RAW_FIELDS}, anio, mes, source_file FROM bronze_roster b"

CONFORM_SCHEMA = f"SELECT * FROM {layers.conformed_sql('bronze_roster')}"

NORMALIZE_TEXT = f"""
    SELECT *, coalesce({layers.cleaned("raw_value")}, '') AS cleaned FROM {_raw_value_counts_sql(False)}"""

PARSE_DATE = f"""
    SELECT *, {layers.parsed(layers.trim_sql("raw_value"))} AS parsed FROM {_raw_value_counts_sql(True)}"""

PERSON_ID = _mapping_sql("run, dv", "id_pcte")

NORMALIZE_GENDER = _mapping_sql("genero", "genero_normalizado")

AGE_AT_CUTOFF = _mapping_sql("fecha_nacimiento, fecha_corte", "edad_en_fecha_corte")

AGE_BAND = _mapping_sql("edad_en_fecha_corte", "grupo_etario")

FLAG_IN_SCOPE = _mapping_sql("nombre_centro", "in_scope")

FILTER_IN_SCOPE = f"SELECT * FROM {SILVER} WHERE {layers.IN_SCOPE}"

ROW_FINGERPRINT = f"""
    SELECT anio, mes, row_hash, count(*) AS row_count FROM {layers.RANKED} GROUP BY ALL"""

CONTENT_FINGERPRINT = f"""
    SELECT sha256(concat({FIELD_COLUMNS})) AS content_hash, count(*) AS row_count
    FROM {SILVER} GROUP BY ALL"""

KEEP_SURVIVORS = f"SELECT * EXCLUDE (rn) FROM {layers.ranked_sql(SILVER)} WHERE rn = 1"

COUNT_DUPLICATES = f"SELECT count(*) AS duplicates FROM {layers.RANKED} WHERE rn > 1"

LIST_PERIODS = _mapping_sql("anio, mes", f"{layers.PERIODO} AS periodo")

CUT_YEARS = f"SELECT DISTINCT anio FROM {layers.GOLD} WHERE mes = 9"

ALIGN_PERIODS = f"SELECT * FROM {layers.PERIOD_COUNTS}"

RECONCILE_BRONZE_SILVER = _audit_stage_sql("BRONZE_VS_SILVER")

RECONCILE_SILVER_GOLD = _audit_stage_sql("SILVER_VS_GOLD_DEDUP_FILTERED")
