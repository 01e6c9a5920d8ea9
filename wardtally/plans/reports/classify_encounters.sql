SELECT service, source_row, code, label, catalog_row IS NOT NULL AS in_catalog,
       category, subcategory, suggested_group
FROM eligible LEFT JOIN entries USING (code)
