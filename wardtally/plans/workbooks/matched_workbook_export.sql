WITH groupings AS (
    SELECT 'category' AS grouped_by, code, category, subcategory FROM entries
    UNION ALL
    SELECT 'suggested_group', code, suggested_group, subcategory FROM entries
),
labelled AS (
    SELECT DISTINCT grouped_by, service, facility_id, code, label, category, subcategory,
           count(label) OVER (PARTITION BY grouped_by, service, facility_id, code) AS code_count
    FROM eligible JOIN groupings USING (code)
    WHERE facility_id IS NOT NULL AND category IS NOT NULL
),
totalled AS (
    SELECT *, (grouped_by, service, facility_id) AS sheet,
           sum(code_count) OVER (PARTITION BY sheet, category)::BIGINT AS in_category,
           sum(code_count) OVER (PARTITION BY sheet)::BIGINT AS in_sheet
    FROM labelled
),
ordered AS (
    SELECT *, row_number() OVER report AS position,
           category IS DISTINCT FROM lag(category) OVER report AS starts_run
    FROM totalled
    WINDOW report AS (
        PARTITION BY sheet ORDER BY in_category DESC, code_count DESC, code, label NULLS LAST
    )
),
runs AS (
    SELECT *, count_if(starts_run) OVER (PARTITION BY sheet ORDER BY position) AS run FROM ordered
),
spans AS (
    SELECT *, position + 1 AS sheet_row,
           CASE WHEN starts_run
                THEN nullif(max(position) OVER (PARTITION BY sheet, run) + 1, sheet_row)
           END AS run_end,
           CASE WHEN position = 1 THEN nullif(max(position) OVER (PARTITION BY sheet) + 1, 2)
           END AS sheet_end
    FROM runs
)
SELECT grouped_by, service, facility_id, position, code, code_count, label,
       CASE WHEN starts_run THEN category END AS category, subcategory,
       CASE WHEN starts_run THEN in_category END AS category_count,
       code_count / nullif(in_category, 0) * 100 AS pct_of_category,
       CASE WHEN position = 1 THEN in_sheet END AS total_count,
       CASE WHEN starts_run THEN in_category / nullif(in_sheet, 0) * 100 END
           AS category_pct_of_total,
       concat_ws('|', 'D' || sheet_row || ':D' || run_end, 'F' || sheet_row || ':F' || run_end,
                 'H2:H' || sheet_end, 'I' || sheet_row || ':I' || run_end) AS merged_ranges
FROM spans
