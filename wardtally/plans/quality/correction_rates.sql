WITH compared AS (
    SELECT service, facility_id, corrected.status IS NULL AS is_void,
           corrected.code IS NOT NULL AND corrected.label IS NOT NULL AS still_counts,
           corrected.code <> classified.code AS has_new_code,
           entries.category IS DISTINCT FROM classified.category AS has_new_category
    FROM classified
    LEFT JOIN corrected USING (service, source_row)
    LEFT JOIN entries ON entries.code = corrected.code
)
SELECT service, facility_id, count(*) AS encounters,
       count(*) FILTER (is_void) AS voided,
       count(*) FILTER (NOT is_void AND NOT still_counts) AS blanked,
       count(*) FILTER (still_counts AND has_new_code) AS recoded,
       count(*) FILTER (still_counts AND has_new_category) AS recategorised,
       (voided + blanked + recoded) / encounters * 100 AS pct_corrected
FROM compared
GROUP BY service, facility_id
