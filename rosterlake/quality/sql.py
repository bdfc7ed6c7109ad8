"""DuckDB SQL reference implementations of the quality queries, used to test the Spark jobs."""

from rosterlake.plans.sql import (
    ACCEPTED_FILES,
    FIELD_SOURCES,
    GOLD,
    ID_PCTE,
    INVENTORY,
    LINES,
    IN_SCOPE,
    FIELD_COLUMNS,
    PERIODO,
    RANKED,
    RECORDS,
    SILVER,
    SOURCE_COLUMNS,
    cleaned,
    conformed_sql,
    parsed,
    raw_field_sql,
    trim_sql,
)

FILLED_CELLS = f"""(SELECT file_id, header_name, count(*) AS filled
    FROM (SELECT file_id, unnest(names) AS header_name, unnest(fields) AS cell FROM {RECORDS})
    WHERE cell NOT IN ('', 'NA') GROUP BY ALL)"""

HEADER_DRIFT = f"""
    SELECT anio, mes, header_name, campo, count(*) AS files, sum(records)::BIGINT AS records,
        coalesce(sum(filled), 0)::BIGINT AS filled
    FROM (SELECT *, unnest(names) AS header_name FROM {ACCEPTED_FILES})
    LEFT JOIN {FILLED_CELLS} USING (file_id, header_name)
    LEFT JOIN {FIELD_SOURCES} ON header_name = upper(source_column)
    GROUP BY anio, mes, header_name, campo"""

MALFORMED_LINES = f"""
    WITH lines AS (SELECT *, if(well_quoted, len(fields), NULL)::INT AS width FROM {LINES})
    SELECT file_path, l.line,
        CASE WHEN l.width IS NULL THEN 'broken_quotes' WHEN l.width < h.width THEN 'too_few_fields'
            WHEN l.width > h.width THEN 'too_many_fields'
            WHEN l.line = h.line AND len(list_distinct(l.fields)) < l.width
                THEN 'repeated_header_name' END AS problem,
        l.width AS found_fields, h.width AS expected_fields, count(*) AS occurrences
    FROM {INVENTORY} JOIN lines l USING (file_id) JOIN lines h USING (file_id)
    WHERE h.is_header AND problem IS NOT NULL GROUP BY ALL"""

MISFILED_FILES = f"""
    SELECT anio, mes, source_file,
        printf('%04d-%02d', year(fecha_corte), month(fecha_corte)) AS suggested_periodo,
        count(*) AS agreeing_rows,
        sum(count(*)) OVER (PARTITION BY anio, mes, source_file)::BIGINT AS dated_rows
    FROM {conformed_sql("bronze_roster")} WHERE fecha_corte IS NOT NULL
    GROUP BY anio, mes, source_file, suggested_periodo
    QUALIFY agreeing_rows > dated_rows / 2 AND suggested_periodo <> {PERIODO}"""


def _alias_values_sql(field: str, idx: int) -> str:
    columns = SOURCE_COLUMNS[field]
    fallback_values = f"[v FOR v IN [{', '.join(map(cleaned, columns[idx + 1 :]))}]::TEXT[] IF v <> '']"
    return f"""SELECT anio, mes, '{field}' AS campo, '{columns[idx]}' AS source_column,
            {cleaned(columns[idx])} AS own, {fallback_values} AS later
        FROM bronze_roster
        WHERE {columns[idx]} IS NOT NULL
            AND coalesce({", ".join([*columns[:idx], "NULL"])}) IS NULL"""


_ALIAS_VALUES = " UNION ALL ".join(
    _alias_values_sql(field, idx)
    for field, columns in SOURCE_COLUMNS.items()
    for idx in range(len(columns))
)
ALIAS_USAGE = f"""
    SELECT anio, mes, campo, source_column, count(*) AS supplied,
        count(*) FILTER (own = '' AND len(later) > 0) AS hiding,
        count(*) FILTER (own <> '' AND len([v FOR v IN later IF v <> own]) > 0) AS conflicting
    FROM ({_ALIAS_VALUES}) GROUP BY ALL"""

FIELD_COMPLETENESS = f"WITH silver AS {SILVER} " + " UNION ALL ".join(
    f"""SELECT anio, mes, '{field}' AS campo, count(*) AS row_count,
            count(*) - count(nullif({field}::TEXT, '')) AS missing,
            missing / row_count AS missing_share,
            count(DISTINCT nullif({field}::TEXT, '')) AS distinct_values
        FROM silver GROUP BY anio, mes""" for field in SOURCE_COLUMNS
)

_DATE_TEXTS = " UNION ALL ".join(
    f"""SELECT anio, mes, source_file, '{field}' AS campo, {trim_sql(raw_field_sql(field))} AS written
        FROM bronze_roster b"""
    for field in ("fecha_nacimiento", "fecha_corte")
)
DATE_FORMAT_PROFILE = rf"""
    SELECT anio, mes, source_file, campo,
        CASE WHEN coalesce(written, '') = '' THEN 'missing'
            WHEN {parsed("written")} IS NULL THEN 'unreadable'
            WHEN contains(written, '/') THEN 'd/m/y'
            WHEN regexp_matches(written, '^\d{{4}}') THEN 'y-m-d' ELSE 'd-m-y' END AS outcome,
        count(*) AS row_count
    FROM ({_DATE_TEXTS}) GROUP BY ALL"""

DATE_CHECKS = f"""
    SELECT anio, mes, check_name, count(*) AS checked, count(*) FILTER (fails) AS failed
    FROM (SELECT anio, mes,
            unnest(['no_birth_date', 'no_cutoff', 'born_after_cutoff', 'cutoff_outside_period'])
                AS check_name,
            unnest([fecha_nacimiento IS NULL, fecha_corte IS NULL, fecha_nacimiento > fecha_corte,
                year(fecha_corte) <> anio OR month(fecha_corte) <> mes]) AS fails
        FROM {GOLD})
    GROUP BY ALL"""

INVALID_IDS = f"""
    WITH ids AS (
        SELECT {ID_PCTE} AS id_pcte, count(*) AS row_count, count(DISTINCT (anio, mes)) AS periods
        FROM {SILVER} GROUP BY ALL),
    summed AS (
        SELECT *, reverse(id_pcte)[2:] AS body,
            len(id_pcte) < 2 OR contains(body, 'K') AS misshapen,
            11 - list_sum([try_cast(body[i + 1] AS INT) * (2 + i % 6) FOR i IN range(len(body))])
                % 11 AS digit
        FROM ids)
    SELECT id_pcte, if(misshapen, 'shape', 'check_digit') AS reason,
        CASE WHEN misshapen THEN NULL WHEN digit = 11 THEN '0' WHEN digit = 10 THEN 'K'
            ELSE digit::TEXT END AS expected_dv,
        row_count, periods
    FROM summed WHERE expected_dv IS DISTINCT FROM id_pcte[-1]"""

BUSINESS_KEY_CONFLICTS = f"""
    SELECT run, dv, fecha_corte, cod_centro, aceptado_rechazado, count(*) AS row_count,
        count(DISTINCT (anio, mes)) AS periods,
        count(DISTINCT coalesce(fecha_nacimiento::TEXT, '')) > 1 AS birth_differs,
        count(DISTINCT nombre_centro) > 1 AS centre_differs,
        count(DISTINCT genero) > 1 AS gender_differs, count(DISTINCT tramo) > 1 AS tier_differs
    FROM {GOLD} GROUP BY ALL HAVING row_count > 1"""

FINGERPRINT_COLLISIONS = f"""
    SELECT anio, mes, row_hash, count(DISTINCT ({FIELD_COLUMNS})) AS variants, count(*) AS row_count,
        arg_min(run, rn) AS kept_run, arg_min(dv, rn) AS kept_dv
    FROM {RANKED} GROUP BY ALL HAVING variants > 1"""

FILE_OVERLAP = f"""
    WITH held AS (
        SELECT *, count(*) OVER (PARTITION BY anio, mes, source_file) AS size
        FROM (SELECT DISTINCT anio, mes, source_file, row_hash FROM {RANKED}))
    SELECT anio, mes, a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared,
        count(*) / max(a.size) AS share_of_a, count(*) / max(b.size) AS share_of_b
    FROM held a JOIN held b USING (anio, mes, row_hash) WHERE a.source_file < b.source_file
    GROUP BY ALL"""

# DuckDB's edit distance counts bytes, so each pair is first mapped to single-byte characters.
OUT_OF_SCOPE_CENTRES = f"""
    WITH unlisted AS (
        SELECT nombre_centro, count(*) AS row_count, count(DISTINCT nullif(id_pcte, '')) AS persons
        FROM {RANKED} WHERE rn = 1 AND in_scope = 'NO' GROUP BY ALL),
    spelt AS (
        SELECT u.nombre_centro, a.nombre_centro AS nearest_name,
            regexp_extract_all(u.nombre_centro, '(?s).') AS own,
            regexp_extract_all(a.nombre_centro, '(?s).') AS other
        FROM unlisted u JOIN allowed_centres a
            ON abs(len(u.nombre_centro) - len(a.nombre_centro)) <= 3),
    near AS (
        SELECT nombre_centro, nearest_name, levenshtein(
            array_to_string(['~'] || [chr(list_position(alphabet, c)) FOR c IN own], ''),
            array_to_string(['~'] || [chr(list_position(alphabet, c)) FOR c IN other], '')
        )::INT AS distance
        FROM (SELECT *, list_sort(list_distinct(own || other)) AS alphabet FROM spelt))
    SELECT * FROM unlisted LEFT JOIN (
        FROM near WHERE distance <= 3
        QUALIFY row_number() OVER (PARTITION BY nombre_centro ORDER BY distance, nearest_name) = 1
    ) USING (nombre_centro)"""

CENTRE_ALIAS_GROUPS = f"""
    WITH RECURSIVE named AS (FROM {SILVER} WHERE nombre_centro <> ''),
    centres AS (
        SELECT *, {IN_SCOPE} AS listed
        FROM (SELECT nombre_centro, count(*) AS row_count FROM named GROUP BY ALL)),
    tied AS (
        SELECT nombre_centro, cod_centro FROM named JOIN centres USING (nombre_centro)
        WHERE cod_centro <> '' GROUP BY ALL HAVING count(*) * 10 >= max(row_count)),
    reach(own, other) AS (
        SELECT nombre_centro, nombre_centro FROM centres UNION
        SELECT own, b.nombre_centro
        FROM reach JOIN tied a ON a.nombre_centro = other JOIN tied b USING (cod_centro))
    SELECT c.nombre_centro, c.row_count,
        first(other ORDER BY o.row_count DESC, other) AS group_name, count(*) AS group_size,
        bool_or(o.listed) AS group_allowed
    FROM centres c JOIN reach ON own = c.nombre_centro JOIN centres o ON other = o.nombre_centro
    GROUP BY ALL"""
