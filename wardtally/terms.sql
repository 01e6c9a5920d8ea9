-- Terms that the jobs' SQL statements share.
WITH services (service, kept_status) AS (
    VALUES ('outpatient', 'TENER EN CUENTA J. DIRECTIVA'),
           ('emergency', 'Urgencias'),
           ('inpatient', 'INTERNACION'),
           ('surgery', 'NO REPETIDO')
),
extracts AS (
    SELECT 'outpatient' AS service, validacion_junta_directiva AS status,
           cod_diag_princl AS code, diag_princ AS label,
           source_row, loaded_at, facility_id, episode_id, patient_id, attended_at, age, sex
    FROM outpatient_visits
    UNION ALL
    SELECT 'emergency', clase_de_consulta, cod_diag_princl, diag_princ,
           source_row, loaded_at, facility_id, episode_id, patient_id, attended_at, age, sex
    FROM emergency_visits
    UNION ALL
    SELECT 'inpatient', validacion_internacion, codigo_diagnostico_alta, texto_diagnostico_alta,
           source_row, loaded_at, facility_id, episode_id, patient_id, attended_at, age, sex
    FROM inpatient_stays
    UNION ALL
    SELECT 'surgery', validar_repetidos, codigo_dx_principal, diagnostico_principal,
           source_row, loaded_at, facility_id, episode_id, patient_id, attended_at, age, sex
    FROM surgery_cases
),
delivered AS (SELECT * FROM extracts JOIN services USING (service)),
eligible AS (SELECT * FROM delivered WHERE status = kept_status),
counted AS (SELECT * FROM eligible WHERE code IS NOT NULL AND label IS NOT NULL),
entries AS (
    SELECT cod_4 AS code, source_row AS catalog_row, descripcion AS description,
           categoria AS category, subcategoria AS subcategory,
           agrupacion_sugerida AS suggested_group
    FROM diagnosis_catalog
    WHERE cod_4 IS NOT NULL
      AND source_row IN (SELECT min(source_row) FROM diagnosis_catalog GROUP BY cod_4)
),
classified AS (SELECT * FROM counted LEFT JOIN entries USING (code)),
corrected AS (
    SELECT service, source_row, status, kept_status, correction_id,
           CASE WHEN change_kind = 'recode' THEN new_code ELSE code END AS code,
           CASE WHEN change_kind = 'recode' THEN new_label ELSE label END AS label
    FROM delivered
    LEFT JOIN (
        SELECT *
        FROM coding_corrections
        WHERE change_kind IN ('recode', 'void')
        QUALIFY row_number() OVER (
            PARTITION BY service, episode_id ORDER BY corrected_at DESC, correction_id DESC
        ) = 1
    ) USING (service, episode_id)
    WHERE change_kind IS DISTINCT FROM 'void'
),
code_counts AS (
    SELECT service, code, count(label) AS code_count
    FROM eligible
    WHERE code IS NOT NULL
    GROUP BY service, code
),
report_rows AS (
    SELECT service, code, code_count, label, category, subcategory, suggested_group
    FROM code_counts
    JOIN (SELECT DISTINCT service, code, label FROM eligible) USING (service, code)
    LEFT JOIN entries USING (code)
),
frequency_lists AS (
    SELECT service,
           row_number() OVER (
               PARTITION BY service ORDER BY code_count DESC, code, label NULLS LAST
           ) AS position,
           code, code_count, label, category, subcategory
    FROM report_rows
),
totalled_rows AS (
    SELECT *,
           sum(code_count) FILTER (category IS NOT NULL)
               OVER (PARTITION BY service, category)::BIGINT AS category_count,
           sum(code_count) FILTER (category IS NOT NULL)
               OVER (PARTITION BY service)::BIGINT AS matched_count,
           sum(code_count) OVER (PARTITION BY service)::BIGINT AS inclusive_count
    FROM report_rows
),
inclusive_reports AS (
    SELECT service,
           row_number() OVER (
               PARTITION BY service
               ORDER BY category_count DESC NULLS LAST, category NULLS LAST,
                        code_count DESC, code, label NULLS LAST
           ) AS position,
           code, code_count, label, category, subcategory, category_count,
           code_count / nullif(category_count, 0) * 100 AS pct_of_category,
           inclusive_count AS total_count,
           category_count / nullif(inclusive_count, 0) * 100 AS category_pct_of_total
    FROM totalled_rows
),
matched_reports AS (
    SELECT service,
           row_number() OVER (
               PARTITION BY service
               ORDER BY category_count DESC, code_count DESC, code, label NULLS LAST
           ) AS position,
           code, code_count, label, category, subcategory, category_count,
           code_count / nullif(category_count, 0) * 100 AS pct_of_category,
           matched_count AS total_count,
           category_count / nullif(matched_count, 0) * 100 AS category_pct_of_total
    FROM totalled_rows
    WHERE category IS NOT NULL
)
