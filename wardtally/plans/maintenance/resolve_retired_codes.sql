WITH RECURSIVE retirements AS (
    SELECT cod_4, replaced_by
    FROM catalog_revisions
    WHERE change_kind IN ('set', 'retire') AND valid_from IS NOT NULL
    QUALIFY change_kind = 'retire'
        AND row_number() OVER (PARTITION BY cod_4 ORDER BY valid_from DESC, revision_id DESC) = 1
),
codes AS (SELECT code, count(*) AS encounters FROM counted GROUP BY code),
walks AS (
    SELECT code, code AS reached, []::VARCHAR[] AS passed FROM codes
    UNION ALL
    SELECT code, replaced_by, list_append(passed, reached)
    FROM walks JOIN retirements ON cod_4 = reached
    WHERE NOT list_contains(passed, reached)
),
ends AS (SELECT * FROM walks ANTI JOIN retirements ON cod_4 = reached)
SELECT code, encounters,
       CASE WHEN passed IS NULL THEN 'loop'
            WHEN reached IS NULL THEN 'withdrawn'
            WHEN len(passed) = 0 THEN 'current'
            ELSE 'replaced' END AS outcome,
       reached AS final_code,
       CASE WHEN reached IS NOT NULL THEN len(passed)::INT END AS hops,
       sum(encounters) FILTER (reached IS NOT NULL) OVER (PARTITION BY reached)::BIGINT
           AS final_encounters
FROM codes LEFT JOIN ends USING (code)
