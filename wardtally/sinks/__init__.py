"""Table and workbook writers. Interrupted writes are never visible and are safe to retry."""
