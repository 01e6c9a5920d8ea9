SELECT source_row, clase_de_consulta, cod_diag_princl, diag_princ FROM emergency_visits
