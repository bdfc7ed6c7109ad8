"""DuckDB SQL reference implementations of the layer queries, used to test the Spark jobs.

Each table is registered as a view with the same name. The helper functions build the steps shared
by several statements, each as a parenthesised subquery over its input.
"""

FIELD_COLUMNS = (
    "run, dv, fecha_nacimiento, fecha_corte, nombre_centro, cod_centro, aceptado_rechazado, "
    "genero, tramo"
)
SURVIVOR_ORDER = "source_file DESC, " + FIELD_COLUMNS.replace(",", " NULLS LAST,")
PERIODO = "printf('%04d-%02d', anio, mes)"
ID_PCTE = "regexp_replace(run || dv, '[^0-9K]', '', 'g')"
GENDER = """CASE WHEN genero IN ('F', 'MUJER') THEN 'FEMENINO'
    WHEN genero IN ('M', 'HOMBRE') THEN 'MASCULINO' ELSE 'NO DEFINIDO' END"""
IN_SCOPE = "nombre_centro IN (SELECT nombre_centro FROM allowed_centres)"
SOURCE_COLUMNS = {
    "run": ["run", "rut"],
    "dv": ["dv", "digito_verificador"],
    "fecha_nacimiento": ["fecha_nacimiento", "fecha_nac"],
    "fecha_corte": ["fecha_corte"],
    "nombre_centro": ["nombre_centro", "centro_salud", "establecimiento"],
    "cod_centro": ["cod_centro", "codigo_centro", "codigo_centro_procedencia"],
    "aceptado_rechazado": ["aceptado_rechazado", "situacion", "estado"],
    "genero": ["genero", "sexo"],
    "tramo": ["tramo", "tramo_prevision", "nivel"],
}
RAW = [
    *(column for columns in SOURCE_COLUMNS.values() for column in columns),
    "observacion",
]
FIELD_SOURCES = "(FROM (VALUES {}) v(campo, source_column, priority))".format(
    ", ".join(
        f"('{field}', '{column}', {priority})"
        for field, columns in SOURCE_COLUMNS.items()
        for priority, column in enumerate(columns)
    )
)


def trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"


def cleaned(text: str) -> str:
    return f"upper(replace({trim_sql(text)}, 'ß', 'SS'))"


def raw_field_sql(field: str) -> str:
    return f"coalesce({', '.join(f'b.{column}' for column in SOURCE_COLUMNS[field])})"


def parsed(text: str) -> str:
    return rf"""CASE WHEN contains({text}, '0000') THEN NULL
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({text}, '%d/%m/%Y')
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '\d\d?-\d\d?-\d{{4}}') THEN try_strptime({text}, '%d-%m-%Y')
        END"""


def age_band_sql(age: str) -> str:
    return f"""CASE WHEN {age} IS NULL THEN 'Sin Información' WHEN {age} < 1 THEN 'Menos de 1 año'
        WHEN {age} < 5 THEN '1 - 4 años' WHEN {age} >= 80 THEN '80 y mas años'
        ELSE printf('%d - %d años', {age} // 5 * 5, {age} // 5 * 5 + 4) END"""


def conformed_sql(bronze: str) -> str:
    field_exprs = (
        (
            parsed(trim_sql(raw_field_sql(field)))
            if field.startswith("fecha")
            else f"coalesce({cleaned(raw_field_sql(field))}, '')"
        )
        for field in SOURCE_COLUMNS
    )
    select_list = ", ".join(
        f"{expr} AS {field}" for expr, field in zip(field_exprs, SOURCE_COLUMNS)
    )
    return f"(SELECT {select_list}, anio, mes, source_file FROM {bronze} b)"


def silver_sql(bronze: str) -> str:
    return f"(FROM {conformed_sql(bronze)} WHERE run <> '')"


def enriched_sql(silver: str) -> str:
    return f"""(SELECT *, {ID_PCTE} AS id_pcte, if({IN_SCOPE}, 'SI', 'NO') AS in_scope,
        {GENDER} AS genero_normalizado,
        year(fecha_corte) - year(fecha_nacimiento) AS edad_en_fecha_corte,
        {age_band_sql("edad_en_fecha_corte")} AS grupo_etario FROM {silver})"""


def ranked_sql(relation: str) -> str:
    return f"""(SELECT *,
        row_number() OVER (PARTITION BY anio, mes, row_hash ORDER BY {SURVIVOR_ORDER}) AS rn
        FROM (SELECT *, sha256(concat({FIELD_COLUMNS}, anio, mes)) AS row_hash FROM {relation}))"""


def gold_of(bronze: str) -> str:
    """Return a subquery that selects the Gold columns and ``row_hash``."""
    ranked = ranked_sql(enriched_sql(silver_sql(bronze)))
    return f"(SELECT * EXCLUDE (rn) FROM {ranked} WHERE rn = 1 AND in_scope = 'SI')"


def upsert_sql(files: str) -> str:
    """Return a subquery for Bronze after upserting the given ``ok`` files."""
    return f"""(FROM bronze_roster ANTI JOIN {files} USING (anio, mes, source_file)
        UNION ALL BY NAME FROM {LANDED} SEMI JOIN {files} USING (anio, mes, source_file))"""


SILVER = silver_sql("bronze_roster")
ENRICHED = enriched_sql(SILVER)
RANKED = ranked_sql(ENRICHED)
GOLD = gold_of("bronze_roster")

INVENTORY = r"""(SELECT * EXCLUDE (folder),
        CASE WHEN regexp_full_match(folder, '\d{6}') THEN folder[3:6]::INT
            WHEN regexp_full_match(folder, '\d{4}-\d{2}') THEN folder[1:4]::INT
            ELSE 2024 END AS anio,
        CASE WHEN regexp_full_match(folder, '\d{6}') THEN folder[1:2]::INT
            WHEN regexp_full_match(folder, '\d{4}-\d{2}') THEN folder[6:7]::INT ELSE 0 END AS mes
    FROM (SELECT *, string_split(file_path, '/')[-1] AS source_file,
        string_split(file_path, '/')[-2] AS folder FROM inbox_files)
    WHERE ends_with(source_file, '.txt') AND source_file[1] NOT IN ('_', '.'))"""

LINES = r"""(SELECT file_id, line_no, line,
        line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM (SELECT *, regexp_replace(
            if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r$', ''
        ) AS line FROM inbox_lines)
    WHERE line <> '')"""

VERDICTS = f"""(WITH lines AS {LINES},
    checked AS (
        SELECT file_id, any_value(h.fields) AS names, count(*) - 1 AS records,
            min(l.line_no) FILTER (NOT l.well_quoted OR len(l.fields) <> len(h.fields)
                OR l.is_header AND len(list_distinct(l.fields)) < len(l.fields)) AS first_bad_line
        FROM lines l JOIN (FROM lines WHERE is_header) h USING (file_id) GROUP BY file_id),
    files AS (FROM {INVENTORY} LEFT JOIN checked USING (file_id))
    SELECT * REPLACE (coalesce(records, 0) AS records),
        CASE WHEN names IS NULL THEN 'empty' WHEN first_bad_line IS NOT NULL THEN 'malformed'
            WHEN EXISTS (FROM files o WHERE o.names IS NOT NULL AND o.first_bad_line IS NULL
                AND o.anio = f.anio AND o.mes = f.mes AND o.source_file = f.source_file
                AND o.file_path > f.file_path) THEN 'superseded' ELSE 'ok' END AS verdict
    FROM files f)"""
ACCEPTED_FILES = f"(FROM {VERDICTS} WHERE verdict = 'ok')"
RECORDS = f"(FROM {ACCEPTED_FILES} JOIN {LINES} USING (file_id) WHERE NOT is_header)"
LANDED = "(SELECT {}, anio, mes, source_file FROM {})".format(
    ", ".join(
        f"nullif(nullif(fields[list_position(names, '{column.upper()}')], ''), 'NA') AS {column}"
        for column in RAW
    ),
    RECORDS,
)
UPDATED_BRONZE = upsert_sql(ACCEPTED_FILES)
LATEST_ENTRIES = """(FROM {} QUALIFY row_number() OVER (
    PARTITION BY periodo, archivo ORDER BY logged_at DESC, filas_leidas DESC NULLS LAST) = 1)"""


def _logged_rows_sql(condition: str) -> str:
    return f"""(FROM bronze_roster WHERE EXISTS (
        FROM ingest_log WHERE archivo = source_file AND periodo = {PERIODO} AND {condition}))"""


INBOX_INVENTORY = f"""
    SELECT file_path, source_file, anio, mes, {PERIODO} AS periodo, size_bytes FROM {INVENTORY}"""

INBOX_VALIDATION = f"SELECT file_path, verdict, records, first_bad_line FROM {VERDICTS}"

CHANGED_FILES = """
    SELECT file_path,
        CASE WHEN o.checksum IS NULL THEN 'added' WHEN n.checksum IS NULL THEN 'removed'
            WHEN o.checksum <> n.checksum THEN 'modified'
            WHEN o.size_bytes <> n.size_bytes OR o.modified_at <> n.modified_at THEN 'touched'
        END AS change_kind,
        o.size_bytes AS old_size, n.size_bytes AS new_size
    FROM seen_files o FULL JOIN inbox_files n USING (file_path) WHERE change_kind IS NOT NULL"""

SILVER_BUILD = f"SELECT * FROM {SILVER}"

PERIOD_EXTRACT = f"SELECT * FROM {SILVER} WHERE anio = 2024 AND mes = 9"

ROSTER_ENRICH = f"SELECT * FROM {ENRICHED}"

DUPLICATE_RANKS = f"SELECT * FROM {ranked_sql(SILVER)}"

GOLD_PUBLISH = f"SELECT * EXCLUDE (row_hash) FROM {GOLD}"

DUPLICATE_QUARANTINE = f"SELECT * FROM {RANKED} WHERE rn > 1"

SEPTEMBER_CUT_EXPORT = SEPTEMBER_SHEET_EXPORT = f"{GOLD_PUBLISH} WHERE mes = 9"

GOLD_SORT_ORDER = f"""
    SELECT nombre_centro, fecha_corte, genero_normalizado, grupo_etario,
        min(place) AS first_position, max(place) AS last_position
    FROM (SELECT *, row_number() OVER (
            ORDER BY nombre_centro, fecha_corte NULLS LAST, genero_normalizado, grupo_etario
        ) AS place FROM {GOLD})
    GROUP BY ALL"""

PERIOD_COUNTS = f"""(
    SELECT * REPLACE (coalesce(gold_rows, 0) AS gold_rows)
    FROM (SELECT anio, mes, count(*) AS bronze_rows FROM bronze_roster GROUP BY ALL)
    JOIN (SELECT anio, mes, count(*) AS silver_rows,
            count(*) FILTER (in_scope = 'SI') AS in_scope_rows
        FROM {ENRICHED} GROUP BY ALL) USING (anio, mes)
    LEFT JOIN (SELECT anio, mes, count(*) AS gold_rows FROM {GOLD} GROUP BY ALL)
        USING (anio, mes))"""

AUDIT_REPORT = f"""
    WITH counts AS {PERIOD_COUNTS}
    SELECT TIMESTAMP '2024-12-16 08:30:00' AS timestamp_ejecucion, 'auditor' AS usuario_ejecutor,
        'nodo' AS maquina, {PERIODO} AS periodo_auditado, etapa, rows_in, rows_out,
        rows_in - rows_out AS diff, 100 * rows_out / nullif(rows_in, 0) AS pct
    FROM (SELECT anio, mes, 'BRONZE_VS_SILVER', bronze_rows, silver_rows FROM counts UNION ALL
        SELECT anio, mes, 'SILVER_VS_GOLD_DEDUP_FILTERED', in_scope_rows, gold_rows FROM counts
    ) stages(anio, mes, etapa, rows_in, rows_out)"""

MISSING_FINGERPRINTS = f"""
    SELECT anio, mes, count(*) FILTER (listed) AS in_scope_rows,
        count(*) FILTER (listed AND published IS NULL) AS missing_rows
    FROM (SELECT anio, mes, {IN_SCOPE} AS listed, concat({FIELD_COLUMNS}) AS content
        FROM {silver_sql(UPDATED_BRONZE)})
    LEFT JOIN (SELECT anio, mes, concat({FIELD_COLUMNS}) AS content, true AS published FROM {GOLD})
        USING (anio, mes, content)
    GROUP BY ALL"""

GOLD_SNAPSHOT_DIFF = f"""
    SELECT anio, mes, row_hash,
        CASE WHEN o.run IS NULL THEN 'added' WHEN n.run IS NULL THEN 'removed' ELSE 'refiled'
        END AS change_kind,
        coalesce(n.id_pcte, o.id_pcte) AS id_pcte,
        coalesce(n.nombre_centro, o.nombre_centro) AS nombre_centro,
        o.source_file AS old_file, n.source_file AS new_file
    FROM {GOLD} o FULL JOIN {gold_of(UPDATED_BRONZE)} n USING (anio, mes, row_hash)
    WHERE o.source_file IS DISTINCT FROM n.source_file"""

GOLD_AS_OF = f"""
    SELECT * EXCLUDE (row_hash) FROM {gold_of(_logged_rows_sql("logged_at <= TIMESTAMP '2023-12-01'"))}"""

PERIOD_CATALOG = f"""
    WITH periods AS (
        SELECT anio, mes, count(DISTINCT source_file) AS files FROM bronze_roster GROUP BY ALL)
    SELECT anio, mes, {PERIODO} AS periodo, files, silver_rows IS NOT NULL AS in_silver,
        coalesce(gold_rows, 0) > 0 AS in_gold, in_gold AND mes = 9 AS has_cut,
        (SELECT min((p.anio - e.anio) * 12 + p.mes - e.mes - 1)::BIGINT FROM periods e
            WHERE e.mes BETWEEN 1 AND 12 AND p.mes BETWEEN 1 AND 12
                AND e.anio * 12 + e.mes < p.anio * 12 + p.mes) AS months_skipped
    FROM periods p LEFT JOIN {PERIOD_COUNTS} USING (anio, mes)"""

ROW_DISPOSITION = f"""
    SELECT anio, mes, source_file, count(*) AS bronze_rows,
        count(*) FILTER (run = '') AS blank_id, count(*) FILTER (rn > 1) AS quarantined,
        count(*) FILTER (rn = 1 AND in_scope = 'NO') AS out_of_scope,
        count(*) FILTER (rn = 1 AND in_scope = 'SI') AS published
    FROM (FROM {RANKED} UNION ALL BY NAME FROM {conformed_sql("bronze_roster")} WHERE run = '')
    GROUP BY ALL"""

MANIFEST_RECONCILIATION = f"""
    SELECT periodo, archivo, filas_leidas AS logged_rows, coalesce(n, 0) AS bronze_rows,
        CASE WHEN logged_at IS NULL THEN 'unlogged' WHEN filas_leidas IS NULL THEN 'unknown'
            WHEN filas_leidas = bronze_rows THEN 'match' ELSE 'mismatch' END AS verdict
    FROM {LATEST_ENTRIES.format("ingest_log")}
    FULL JOIN (SELECT {PERIODO} AS periodo, source_file AS archivo, count(*) AS n
        FROM bronze_roster GROUP BY ALL) USING (periodo, archivo)"""

_ON_TIME = _logged_rows_sql(
    "year(logged_at) * 12 + month(logged_at) <= anio * 12 + mes + 1"
)
LATE_FILE_IMPACT = f"""
    SELECT anio, mes, nombre_centro, coalesce(n, 0) AS on_time_rows, final_rows,
        final_rows - on_time_rows AS restated
    FROM (SELECT anio, mes, nombre_centro, count(*) AS final_rows FROM {GOLD} GROUP BY ALL)
    LEFT JOIN (SELECT anio, mes, nombre_centro, count(*) AS n FROM {gold_of(_ON_TIME)} GROUP BY ALL)
        USING (anio, mes, nombre_centro)
    WHERE mes BETWEEN 1 AND 12"""
