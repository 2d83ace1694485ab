SELECT city, file_id, status, count(record_no) AS n_records
FROM archive_files
LEFT JOIN archive_records USING (city, file_id)
GROUP BY ALL
