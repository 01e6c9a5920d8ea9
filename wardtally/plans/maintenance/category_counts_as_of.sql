WITH dated AS (
    SELECT service, code, category AS base_category,
           CASE change_kind WHEN 'set' THEN categoria WHEN 'retire' THEN NULL ELSE category END
               AS dated_category
    FROM classified
    LEFT JOIN catalog_revisions
        ON cod_4 = code AND change_kind IN ('set', 'retire') AND valid_from <= attended_at::DATE
    WHERE attended_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service, source_row ORDER BY valid_from DESC, revision_id DESC
    ) = 1
)
SELECT service, base_category, dated_category, count(*) AS encounters,
       count(DISTINCT code) AS codes
FROM dated
GROUP BY service, base_category, dated_category
