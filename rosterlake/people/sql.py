"""DuckDB SQL reference implementations of the person-level queries, used to test the Spark jobs."""

from rosterlake.plans.sql import (
    ENRICHED,
    GOLD,
    LANDED,
    PERIODO,
    SURVIVOR_ORDER,
    conformed_sql,
    enriched_sql,
    gold_of,
)


def monthly_records_sql(gold: str) -> str:
    return f"""(SELECT id_pcte, anio, mes, nombre_centro, aceptado_rechazado, tramo,
            fecha_nacimiento, genero_normalizado, edad_en_fecha_corte,
            count(*) OVER (PARTITION BY id_pcte, anio, mes) AS gold_rows
        FROM {gold} WHERE id_pcte <> '' AND mes BETWEEN 1 AND 12
        QUALIFY row_number() OVER (
            PARTITION BY id_pcte, anio, mes ORDER BY {SURVIVOR_ORDER}) = 1)"""


RECORDS = monthly_records_sql(GOLD)

# Shared CTEs: roster months, records with their month's step, and per-person step transitions.
TIMELINE = f"""records AS {RECORDS},
    months AS (
        SELECT *, {PERIODO} AS periodo, row_number() OVER (ORDER BY anio, mes) AS step,
            step = count(*) OVER () AS is_last
        FROM (SELECT DISTINCT anio, mes FROM records)),
    timeline AS (FROM records JOIN months USING (anio, mes)),
    pairs AS (
        SELECT id_pcte, step, anio, mes, old_centre, new_centre,
            CASE WHEN new_centre IS NULL THEN 'left' WHEN old_centre <> new_centre THEN 'moved'
                WHEN old_centre = new_centre THEN NULL
                WHEN step = (SELECT min(step) FROM timeline t WHERE t.id_pcte = n.id_pcte)
                    THEN 'joined' ELSE 'returned' END AS change_kind
        FROM (SELECT id_pcte, step + 1 AS step, nombre_centro AS old_centre FROM timeline) o
        FULL JOIN (SELECT id_pcte, step, nombre_centro AS new_centre FROM timeline) n
            USING (id_pcte, step)
        JOIN months USING (step) WHERE step > 1)"""

PERSON_MONTHS = f"SELECT * FROM {RECORDS}"

_SUMMARY = f"""SELECT id_pcte, first({PERIODO} ORDER BY anio, mes) AS first_periodo,
        last({PERIODO} ORDER BY anio, mes) AS last_periodo,
        last(nombre_centro ORDER BY anio, mes, is_update) AS nombre_centro,
        last(aceptado_rechazado ORDER BY anio, mes, is_update) AS aceptado_rechazado,
        last(tramo ORDER BY anio, mes, is_update) AS tramo
    FROM records"""
PERSON_MASTER_UPSERT = f"""
    WITH records AS (
        SELECT *, false AS is_update FROM {RECORDS}
        UNION ALL SELECT *, true FROM {monthly_records_sql(gold_of(LANDED))})
    SELECT n.*,
        CASE WHEN o.id_pcte IS NULL THEN 'inserted' WHEN n = o THEN 'unchanged' ELSE 'updated'
        END AS outcome
    FROM ({_SUMMARY} GROUP BY id_pcte) n
    LEFT JOIN ({_SUMMARY} WHERE NOT is_update GROUP BY id_pcte) o ON n.id_pcte = o.id_pcte"""

PERSON_HISTORY = f"""
    WITH {TIMELINE}
    SELECT id_pcte, row_number() OVER (PARTITION BY id_pcte ORDER BY min(step)) AS version_no,
        nombre_centro, tramo, aceptado_rechazado, arg_min(periodo, step) AS valid_from,
        arg_max(periodo, step) AS valid_to, bool_or(is_last) AS is_current
    FROM (SELECT *, step - row_number() OVER (
            PARTITION BY id_pcte, nombre_centro, tramo, aceptado_rechazado ORDER BY step
        ) AS island FROM timeline)
    GROUP BY id_pcte, nombre_centro, tramo, aceptado_rechazado, island"""

ENROLMENT_SPELLS = f"""
    WITH {TIMELINE}
    SELECT id_pcte, arg_min(periodo, step) AS first_periodo, arg_max(periodo, step) AS last_periodo,
        count(*) AS month_count, count(DISTINCT nombre_centro) AS centres,
        min(step) - lag(max(step)) OVER (PARTITION BY id_pcte ORDER BY island) - 1 AS gap_before,
        bool_or(is_last) AS is_open
    FROM (SELECT *, step - row_number() OVER (PARTITION BY id_pcte ORDER BY step) AS island
        FROM timeline)
    GROUP BY id_pcte, island"""

ROSTER_CHANGE_FEED = f"""
    WITH {TIMELINE}
    SELECT id_pcte, anio, mes, change_kind, old_centre, new_centre
    FROM pairs WHERE change_kind IS NOT NULL"""

CENTRE_MONTHLY_FLOWS = f"""
    WITH {TIMELINE}
    SELECT anio, mes, nombre_centro, count(*) FILTER (NOT is_new) AS opening,
        count(*) FILTER (change_kind = 'joined') AS joined,
        count(*) FILTER (change_kind = 'returned') AS returned,
        count(*) FILTER (change_kind = 'moved' AND is_new) AS moved_in,
        count(*) FILTER (change_kind = 'moved' AND NOT is_new) AS moved_out,
        count(*) FILTER (change_kind = 'left') AS departed, count(*) FILTER (is_new) AS closing
    FROM (SELECT *, unnest([old_centre, new_centre]) AS nombre_centro,
        unnest([false, true]) AS is_new FROM pairs)
    WHERE nombre_centro IS NOT NULL GROUP BY ALL"""

CENTRE_TRANSFERS = f"""
    WITH {TIMELINE},
    routes AS (
        SELECT anio, old_centre, new_centre, count(*) AS moves, count(DISTINCT id_pcte) AS persons
        FROM pairs WHERE change_kind = 'moved' GROUP BY ALL)
    SELECT r.*, r.moves - coalesce(b.moves, 0) AS net_moves,
        r.moves / sum(r.moves) OVER (PARTITION BY r.anio, r.old_centre) AS share_of_origin
    FROM routes r LEFT JOIN routes b
        ON b.anio = r.anio AND b.old_centre = r.new_centre AND b.new_centre = r.old_centre"""

COHORT_RETENTION = f"""
    WITH {TIMELINE},
    starts AS (FROM timeline QUALIFY step = min(step) OVER (PARTITION BY id_pcte))
    SELECT s.periodo AS cohort, ((m.anio - s.anio) * 12 + m.mes - s.mes)::BIGINT AS months_since,
        count(*) AS cohort_size, count(t.id_pcte) AS retained,
        count(*) FILTER (t.nombre_centro = s.nombre_centro) AS same_centre,
        count(t.id_pcte) / count(*) AS retention
    FROM starts s JOIN months m ON m.step >= s.step
    LEFT JOIN timeline t ON t.id_pcte = s.id_pcte AND t.step = m.step
    GROUP BY ALL"""

SEPTEMBER_YEAR_CHANGE = f"""
    WITH cuts AS (FROM {RECORDS} WHERE mes = 9),
    pairs AS (
        FROM (SELECT id_pcte, anio + 1 AS anio, nombre_centro AS old_centre FROM cuts)
        FULL JOIN (SELECT id_pcte, anio, nombre_centro AS new_centre FROM cuts)
            USING (id_pcte, anio)
        WHERE anio IN (SELECT anio FROM cuts INTERSECT SELECT anio + 1 FROM cuts))
    SELECT anio, nombre_centro, count(*) FILTER (NOT is_new) AS opening,
        count(*) FILTER (is_new AND old_centre = new_centre) AS kept,
        count(*) FILTER (is_new AND old_centre <> new_centre) AS moved_in,
        count(*) FILTER (NOT is_new AND old_centre <> new_centre) AS moved_out,
        count(*) FILTER (old_centre IS NULL) AS gained,
        count(*) FILTER (new_centre IS NULL) AS lost,
        count(*) FILTER (is_new) AS closing
    FROM (SELECT *, unnest([old_centre, new_centre]) AS nombre_centro,
        unnest([false, true]) AS is_new FROM pairs)
    WHERE nombre_centro IS NOT NULL GROUP BY ALL"""

CENTRE_POPULATION_PROJECTION = f"""
    WITH RECURSIVE {TIMELINE},
    centres AS MATERIALIZED (
        SELECT nombre_centro, count(*) FILTER (is_last) AS present,
            (SELECT count(*) FROM pairs WHERE old_centre IS NULL AND new_centre = nombre_centro)
                / (SELECT count(*) - 1 FROM months) AS inflow
        FROM timeline WHERE (SELECT count(*) FROM months) > 1 GROUP BY nombre_centro),
    terms AS MATERIALIZED (
        SELECT old_centre, new_centre,
            count(*) / sum(count(*)) OVER (PARTITION BY old_centre) AS rate, 0::DOUBLE AS inflow
        FROM pairs GROUP BY old_centre, new_centre
        UNION ALL SELECT nombre_centro, nombre_centro, 0, inflow FROM centres),
    ahead(nombre_centro, months_ahead, projected) AS (
        SELECT nombre_centro, 0, present::DOUBLE FROM centres UNION ALL
        SELECT new_centre, months_ahead + 1, sum(projected * rate + inflow)
        FROM ahead JOIN terms ON old_centre = nombre_centro
        WHERE months_ahead < 24 AND new_centre IS NOT NULL GROUP BY ALL)
    SELECT * FROM ahead WHERE months_ahead > 0"""

MULTI_CENTRE_ENROLMENTS = f"""
    SELECT id_pcte, anio, mes, count(*) AS row_count, count(DISTINCT nombre_centro) AS centres,
        count(DISTINCT nombre_centro) FILTER (aceptado_rechazado = 'ACEPTADO') AS accepted_centres,
        min(nombre_centro) AS first_centre, max(nombre_centro) AS last_centre
    FROM {GOLD} WHERE id_pcte <> '' GROUP BY ALL HAVING centres > 1"""

PERSON_ATTRIBUTE_CONFLICTS = f"""
    SELECT id_pcte, count(*) AS row_count, count(DISTINCT birth) AS birth_dates,
        count(DISTINCT gender) AS genders,
        first(birth ORDER BY birth_rows DESC, birth) AS best_birth_date,
        first(gender ORDER BY gender_rows DESC, gender) AS best_gender
    FROM (SELECT *, count(birth) OVER (PARTITION BY id_pcte, birth) AS birth_rows,
            count(gender) OVER (PARTITION BY id_pcte, gender) AS gender_rows
        FROM (SELECT id_pcte, fecha_nacimiento AS birth,
            nullif(genero_normalizado, 'NO DEFINIDO') AS gender FROM {GOLD} WHERE id_pcte <> ''))
    GROUP BY id_pcte HAVING birth_dates > 1 OR genders > 1"""

BLANK_ID_RECOVERY = f"""
    WITH records AS (SELECT *, anio * 12 + mes AS t FROM {RECORDS}),
    dropped AS (
        SELECT anio, mes, nombre_centro, fecha_nacimiento, genero_normalizado,
            count(*) AS dropped_rows
        FROM {enriched_sql(conformed_sql("bronze_roster"))}
        WHERE run = '' AND in_scope = 'SI' AND mes BETWEEN 1 AND 12 AND fecha_nacimiento IS NOT NULL
        GROUP BY ALL),
    matched AS (
        SELECT d.*, if(present.id_pcte IS NULL, r.id_pcte, NULL) AS candidate
        FROM dropped d
        LEFT JOIN records r ON r.nombre_centro = d.nombre_centro
            AND r.fecha_nacimiento = d.fecha_nacimiento
            AND r.genero_normalizado = d.genero_normalizado AND abs(r.t - d.anio * 12 - d.mes) = 1
        LEFT JOIN records present
            ON present.id_pcte = r.id_pcte AND present.t = d.anio * 12 + d.mes)
    SELECT * EXCLUDE (candidate), count(DISTINCT candidate) AS candidates,
        if(count(DISTINCT candidate) = 1, min(candidate), NULL) AS suggested_id
    FROM matched GROUP BY ALL"""

ID_TYPO_PAIRS = f"""
    WITH traits AS (
        SELECT DISTINCT id_pcte, fecha_nacimiento, genero_normalizado FROM {ENRICHED})
    SELECT DISTINCT id_a, id_b, places[1]::INT AS differs_at
    FROM (SELECT a.id_pcte AS id_a, b.id_pcte AS id_b,
            [i FOR i IN generate_series(1, len(id_a)) IF id_a[i] <> id_b[i]] AS places
        FROM traits a JOIN traits b USING (fecha_nacimiento, genero_normalizado)
        WHERE a.id_pcte < b.id_pcte AND len(a.id_pcte) = len(b.id_pcte))
    WHERE len(places) = 1"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE ids AS (SELECT DISTINCT id_pcte FROM {ENRICHED} WHERE id_pcte <> ''),
    links AS MATERIALIZED (
        SELECT unnest([id_a, id_b]) AS a, unnest([id_b, id_a]) AS b
        FROM (SELECT id_a, id_b FROM ({ID_TYPO_PAIRS}) UNION
            SELECT id_a, id_b FROM id_reviews
            WHERE same_person AND id_a IN (FROM ids) AND id_b IN (FROM ids))),
    reach(id_pcte, other) AS (
        SELECT id_pcte, id_pcte FROM ids UNION SELECT id_pcte, b FROM reach JOIN links ON a = other)
    SELECT id_pcte, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL"""
