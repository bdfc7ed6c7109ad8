"""Column names and types of the roster layers.

The names are Spanish, as in the source files: ``anio`` and ``mes`` are year and month, ``run``
and ``dv`` the national id and its check digit, ``fecha_corte`` the cut-off date and ``tramo`` the
insurance tier.
"""

from collections.abc import Iterable

# The nine roster fields in fingerprint order, each with its header aliases in priority order.
HEADER_ALIASES = {
    "run": ("RUN", "RUT"),
    "dv": ("DV", "DIGITO_VERIFICADOR"),
    "fecha_nacimiento": ("FECHA_NACIMIENTO", "FECHA_NAC"),
    "fecha_corte": ("FECHA_CORTE",),
    "nombre_centro": ("NOMBRE_CENTRO", "CENTRO_SALUD", "ESTABLECIMIENTO"),
    "cod_centro": ("COD_CENTRO", "CODIGO_CENTRO", "CODIGO_CENTRO_PROCEDENCIA"),
    "aceptado_rechazado": ("ACEPTADO_RECHAZADO", "SITUACION", "ESTADO"),
    "genero": ("GENERO", "SEXO"),
    "tramo": ("TRAMO", "TRAMO_PREVISION", "NIVEL"),
}
FIELDS = tuple(HEADER_ALIASES)
DATE_FIELDS = ("fecha_nacimiento", "fecha_corte")

# Bronze has one lower-case column per known header; all other headers go into a map column.
KNOWN_HEADERS = (
    *(name for names in HEADER_ALIASES.values() for name in names),
    "OBSERVACION",
)
RAW_COLUMNS = tuple(header.lower() for header in KNOWN_HEADERS)
OTHER_FIELDS = "other_fields"

PERIOD = ("anio", "mes")
FILE_KEY = (*PERIOD, "source_file")
FINGERPRINT_KEY = ("row_hash", *PERIOD)

ARCHIVE_COLUMNS = (*RAW_COLUMNS, *FILE_KEY)
SILVER_COLUMNS = (*FIELDS, *FILE_KEY)
GOLD_COLUMNS = (
    *SILVER_COLUMNS,
    "id_pcte",
    "in_scope",
    "genero_normalizado",
    "edad_en_fecha_corte",
    "grupo_etario",
)
QUARANTINE_COLUMNS = (*GOLD_COLUMNS, "row_hash", "rn")
LISTING_COLUMNS = ("file_path", "size_bytes", "modified_at", "checksum")
MANIFEST_COLUMNS = ("archivo", "periodo", "filas_leidas", "estado", "logged_at")
VERDICT_COLUMNS = ("file_path", "verdict", "records", "first_bad_line")
AUDIT_COLUMNS = (
    "timestamp_ejecucion",
    "usuario_ejecutor",
    "maquina",
    "periodo_auditado",
    "etapa",
    "rows_in",
    "rows_out",
    "diff",
    "pct",
)
COMPLETENESS_COLUMNS = (*PERIOD, "in_scope_rows", "missing_rows")
REFILING_COLUMNS = (*FILE_KEY, "target", "outcome")

# Categorical values used in report aggregations.
ACCEPTED, REJECTED = "ACEPTADO", "RECHAZADO"
IN_SCOPE, OUT_OF_SCOPE = "SI", "NO"
TIERS = ("A", "B", "C", "D")

_NON_TEXT_TYPES = {
    "anio": "int",
    "mes": "int",
    "fecha_nacimiento": "timestamp_ntz",
    "fecha_corte": "timestamp_ntz",
    "edad_en_fecha_corte": "bigint",
    "rn": "bigint",
    "size_bytes": "bigint",
    "modified_at": "timestamp_ntz",
    "filas_leidas": "bigint",
    "logged_at": "timestamp_ntz",
    "records": "bigint",
    "first_bad_line": "bigint",
    "timestamp_ejecucion": "timestamp_ntz",
    "rows_in": "bigint",
    "rows_out": "bigint",
    "diff": "bigint",
    "pct": "double",
    "in_scope_rows": "bigint",
    "missing_rows": "bigint",
}


def ddl(columns: Iterable[str]) -> str:
    """Return the Spark DDL schema string for ``columns``. Types default to string."""
    return ", ".join(
        f"{name} {_NON_TEXT_TYPES.get(name, 'string')}" for name in columns
    )


ARCHIVE_SCHEMA = ", ".join([*(f"{name} string" for name in RAW_COLUMNS), ddl(FILE_KEY)])
BRONZE_SCHEMA = f"{ARCHIVE_SCHEMA}, {OTHER_FIELDS} map<string, string>"
