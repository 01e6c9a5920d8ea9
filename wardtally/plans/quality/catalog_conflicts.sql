SELECT entries.code, count(*) AS catalog_rows, catalog_row AS winning_row, category,
       count(*) FILTER (
           categoria IS DISTINCT FROM category OR subcategoria IS DISTINCT FROM subcategory
       ) AS conflicting_rows,
       (SELECT count(*) FROM counted WHERE counted.code = entries.code) AS encounters
FROM entries JOIN diagnosis_catalog ON cod_4 = entries.code
GROUP BY entries.code, catalog_row, category
HAVING count(*) > 1
