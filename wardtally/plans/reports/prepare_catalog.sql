SELECT source_row, cod_4 AS code, categoria AS category, subcategoria AS subcategory
FROM diagnosis_catalog
