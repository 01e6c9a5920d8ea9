WITH cleaned AS (
    SELECT service, code AS typed, upper(regexp_replace(code, '[^A-Za-z0-9]', '', 'g')) AS bare,
           CASE WHEN length(bare) = 3 THEN bare || 'X' ELSE bare END AS tidy
    FROM counted
),
replaced AS (
    SELECT service, typed,
           CASE WHEN typed NOT IN (SELECT code FROM entries) AND tidy IN (SELECT code FROM entries)
                THEN tidy ELSE typed END AS code
    FROM cleaned
)
SELECT service, code, category, count(*) AS encounters,
       count(*) FILTER (code <> typed) AS repaired, count(DISTINCT typed) AS spellings
FROM replaced LEFT JOIN entries USING (code)
GROUP BY service, code, category
