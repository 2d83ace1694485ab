-- The records of the archives and of the good feed pages; body_id is the file's or the page's.
SELECT 'archive' AS origin, city, file_id AS body_id, record_no, record FROM archive_records
UNION ALL
SELECT 'feed', city, page_id, generate_subscripts(records, 1), unnest(records) FROM good_pages
