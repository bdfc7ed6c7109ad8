"""DuckDB SQL reference implementations of the reports, used to test the Spark jobs."""

from rosterlake.plans.sql import GOLD, age_band_sql
from rosterlake.quality.sql import INVALID_IDS

_PERSONS = "count(DISTINCT nullif(id_pcte, '')) AS persons"
MONTHLY_ENROLMENTS = f"""(SELECT anio, mes, nombre_centro, count(*) AS enrolments
    FROM {GOLD} WHERE mes BETWEEN 1 AND 12 GROUP BY ALL)"""

SEPTEMBER_POPULATION = f"""
    SELECT anio, nombre_centro, genero_normalizado, grupo_etario, count(*) AS enrolments,
        count(*) FILTER (aceptado_rechazado = 'ACEPTADO') AS accepted, {_PERSONS}
    FROM {GOLD} WHERE mes = 9 GROUP BY ALL"""

VALIDATED_POPULATION = f"""
    WITH cut AS (FROM {GOLD} WHERE mes = 9 AND id_pcte <> ''),
    claims AS (
        SELECT anio, id_pcte, list(DISTINCT nombre_centro) AS accepting
        FROM cut WHERE aceptado_rechazado = 'ACEPTADO' GROUP BY ALL)
    SELECT anio, nombre_centro, count(*) AS persons, count(*) FILTER (standing = 1) AS wrong_id,
        count(*) FILTER (standing = 2) AS not_accepted, count(*) FILTER (standing = 3) AS disputed,
        count(*) FILTER (standing = 4) AS validated
    FROM (SELECT DISTINCT anio, nombre_centro, id_pcte,
            CASE WHEN id_pcte IN (SELECT id_pcte FROM ({INVALID_IDS})) THEN 1
                WHEN accepting = [nombre_centro] THEN 4
                WHEN list_contains(accepting, nombre_centro) THEN 3 ELSE 2 END AS standing
        FROM cut LEFT JOIN claims USING (anio, id_pcte))
    GROUP BY ALL"""

POPULATION_SUBTOTALS = f"""
    SELECT anio, mes, nombre_centro, genero_normalizado, grupo_etario, count(*) AS enrolments,
        {_PERSONS}
    FROM {GOLD} GROUP BY anio, mes, CUBE (nombre_centro, genero_normalizado, grupo_etario)"""

TIER_AND_REJECTION_TABLE = f"""
    SELECT anio, mes, nombre_centro, count(*) AS enrolments,
        count(*) FILTER (tramo = 'A') AS tramo_a, count(*) FILTER (tramo = 'B') AS tramo_b,
        count(*) FILTER (tramo = 'C') AS tramo_c, count(*) FILTER (tramo = 'D') AS tramo_d,
        enrolments - tramo_a - tramo_b - tramo_c - tramo_d AS tramo_other,
        count(*) FILTER (aceptado_rechazado = 'ACEPTADO') AS accepted,
        count(*) FILTER (aceptado_rechazado = 'RECHAZADO') AS rejected,
        rejected / nullif(accepted + rejected, 0) AS rejection_rate
    FROM {GOLD} GROUP BY anio, mes, nombre_centro"""

AGE_RULE_IMPACT = f"""
    SELECT anio, grupo_etario, {age_band_sql("completed")} AS completed_band, count(*) AS enrolments
    FROM (SELECT *, edad_en_fecha_corte
            - (strftime(fecha_corte, '%m%d') < strftime(fecha_nacimiento, '%m%d'))::INT AS completed
        FROM {GOLD} WHERE mes = 9)
    GROUP BY ALL"""

AUDIT_SAMPLE = f"""
    SELECT *, stratum_rows / count(*) OVER (PARTITION BY anio, nombre_centro) AS weight
    FROM (SELECT anio, nombre_centro, row_hash, id_pcte, source_file,
            count(*) OVER (PARTITION BY anio, nombre_centro) AS stratum_rows
        FROM {GOLD} WHERE mes = 9
        QUALIFY row_number() OVER (PARTITION BY anio, nombre_centro ORDER BY row_hash) <= 25)"""

CENTRE_MONTHLY_TREND = f"""
    WITH counts AS (SELECT *, anio * 12 + mes AS t FROM {MONTHLY_ENROLMENTS})
    SELECT c.anio, c.mes, c.nombre_centro, c.enrolments,
        c.enrolments - m.enrolments AS month_change, c.enrolments - y.enrolments AS year_change,
        c.enrolments / sum(c.enrolments) OVER (PARTITION BY c.t) AS month_share,
        rank() OVER (PARTITION BY c.t ORDER BY c.enrolments DESC) AS size_rank
    FROM counts c
    LEFT JOIN counts m ON m.nombre_centro = c.nombre_centro AND m.t = c.t - 1
    LEFT JOIN counts y ON y.nombre_centro = c.nombre_centro AND y.t = c.t - 12"""

CENTRE_VOLUME_ANOMALIES = f"""
    WITH counts AS {MONTHLY_ENROLMENTS},
    grid AS (
        SELECT anio, mes, nombre_centro, coalesce(enrolments, 0) AS enrolments
        FROM (SELECT *, unnest((SELECT list(DISTINCT nombre_centro) FROM counts)) AS nombre_centro
            FROM (SELECT DISTINCT anio, mes FROM counts))
        LEFT JOIN counts USING (anio, mes, nombre_centro))
    SELECT *, coalesce(abs(enrolments - baseline) > baseline / 4, false) AS is_anomaly
    FROM (SELECT *, if(count(*) OVER w >= 3, median(enrolments) OVER w, NULL) AS baseline
        FROM grid WINDOW w AS (
            PARTITION BY nombre_centro ORDER BY anio, mes ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
        ))"""
