SELECT DISTINCT * FROM title_records
