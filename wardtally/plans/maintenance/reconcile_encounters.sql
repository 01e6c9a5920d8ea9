WITH RECURSIVE retirements AS (
    SELECT cod_4, replaced_by
    FROM catalog_revisions
    WHERE change_kind IN ('set', 'retire') AND valid_from IS NOT NULL
    QUALIFY change_kind = 'retire'
        AND row_number() OVER (PARTITION BY cod_4 ORDER BY valid_from DESC, revision_id DESC) = 1
),
walks AS (
    SELECT cod_4 AS code, cod_4 AS reached, []::VARCHAR[] AS passed FROM retirements
    UNION ALL
    SELECT code, replaced_by, list_append(passed, reached)
    FROM walks JOIN retirements ON cod_4 = reached
    WHERE NOT list_contains(passed, reached)
),
ends AS (SELECT code, reached FROM walks ANTI JOIN retirements ON cod_4 = reached),
latest_rows AS (
    SELECT service, source_row, code, label
    FROM eligible
    QUALIFY episode_id IS NULL OR row_number() OVER (
        PARTITION BY service, episode_id ORDER BY loaded_at DESC, source_row DESC
    ) = 1
),
corrected_rows AS (
    SELECT service, code, label, upper(regexp_replace(code, '[^A-Za-z0-9]', '', 'g')) AS bare,
           CASE WHEN length(bare) = 3 THEN bare || 'X' ELSE bare END AS tidy
    FROM corrected SEMI JOIN latest_rows USING (service, source_row)
),
repaired_rows AS (
    SELECT service, label,
           CASE WHEN code NOT IN (SELECT code FROM entries) AND tidy IN (SELECT code FROM entries)
                THEN tidy ELSE code END AS code
    FROM corrected_rows
),
staged AS (
    SELECT 1 AS stage, service, code, label FROM eligible
    UNION ALL SELECT 2, service, code, label FROM latest_rows
    UNION ALL SELECT 3, service, code, label FROM corrected_rows
    UNION ALL SELECT 4, service, code, label FROM repaired_rows
    UNION ALL
    SELECT 5, service, coalesce(reached, code), label FROM repaired_rows LEFT JOIN ends USING (code)
),
counts AS (
    SELECT service, category,
           count(*) FILTER (stage = 1) AS delivered, count(*) FILTER (stage = 2) AS deduplicated,
           count(*) FILTER (stage = 3) AS corrected, count(*) FILTER (stage = 4) AS repaired,
           count(*) FILTER (stage = 5) AS resolved
    FROM staged LEFT JOIN entries USING (code)
    WHERE code IS NOT NULL AND label IS NOT NULL
    GROUP BY service, category
)
SELECT *, resolved / nullif(sum(resolved) OVER (PARTITION BY service), 0) * 100 AS pct_of_service
FROM counts
