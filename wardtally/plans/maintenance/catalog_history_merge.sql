WITH versions AS (
    SELECT code, NULL::DATE AS valid_from, category, subcategory, false AS retired FROM entries
    UNION ALL
    SELECT cod_4, valid_from, CASE WHEN change_kind = 'set' THEN categoria END,
           CASE WHEN change_kind = 'set' THEN subcategoria END, change_kind = 'retire'
    FROM catalog_revisions
    WHERE change_kind IN ('set', 'retire') AND cod_4 IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY cod_4, valid_from)
)
SELECT code, row_number() OVER in_time::INT AS version, valid_from,
       lead(valid_from) OVER in_time AS valid_to, category, subcategory, retired
FROM versions
WINDOW in_time AS (PARTITION BY code ORDER BY valid_from NULLS FIRST)
