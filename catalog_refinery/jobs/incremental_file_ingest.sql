SELECT DISTINCT file_name, record_no, show_id, type, title, director, "cast", country, date_added, release_year, rating,
       duration, listed_in, description
FROM {{bronze_record_rows}} b
