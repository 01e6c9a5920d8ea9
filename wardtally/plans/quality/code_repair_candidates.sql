-- Makes every slip with every character that the catalog's codes use, and looks the results up.
WITH unknown AS (SELECT code, label FROM classified WHERE catalog_row IS NULL),
places AS (
    SELECT code, unnest(range(length(code) + 1)) AS place FROM (SELECT DISTINCT code FROM unknown)
),
letters AS (SELECT unnest(string_split(code, '')) AS letter FROM entries UNION SELECT ''),
slips AS (
    SELECT DISTINCT code,
           unnest([
               left(code, place) || letter || substr(code, place + 1),
               left(code, place) || letter || substr(code, place + 2)
           ]) AS candidate
    FROM (SELECT code, place, unnest((SELECT list(letter) FROM letters)) AS letter FROM places)
)
SELECT slips.code, candidate, count(*) AS encounters,
       count(*) FILTER (label = description) AS label_matches,
       row_number() OVER (PARTITION BY slips.code ORDER BY label_matches DESC, candidate)
           AS position
FROM slips
JOIN entries ON entries.code = candidate
JOIN unknown ON unknown.code = slips.code
GROUP BY slips.code, candidate
