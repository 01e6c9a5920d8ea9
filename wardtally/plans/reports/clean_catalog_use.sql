SELECT source_row, cod_4 AS code, categoria AS category, subcategoria AS subcategory,
       (SELECT count(*) FROM classified WHERE catalog_row = diagnosis_catalog.source_row)
           AS code_count
FROM diagnosis_catalog
