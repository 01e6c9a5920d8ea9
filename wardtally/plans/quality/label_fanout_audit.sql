SELECT service, code, count(*) AS labels,
       count(DISTINCT lower(regexp_replace(strip_accents(label), '[^A-Za-z0-9]', '', 'g')))
           AS wordings,
       code_count, (count(*) - 1) * code_count AS excess
FROM report_rows
GROUP BY service, code, code_count
HAVING count(*) > 1
