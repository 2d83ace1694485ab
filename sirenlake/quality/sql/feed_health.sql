SELECT
    city,
    strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d') AS fetch_date,
    count(*) AS n_pages,
    count(*) FILTER (len(records) > 0) AS n_good,
    count(*) FILTER (len(records) = 0) AS n_empty,
    count(*) - count(*) FILTER (if(city = 'NYC', status_code = 200, status_code NOT BETWEEN 400 AND 599)) AS n_failed,
    n_pages - n_good - n_empty - n_failed AS n_garbled,
    n_good - count(DISTINCT body) FILTER (len(records) > 0) AS n_repeated,
    coalesce(sum(len(records)), 0)::BIGINT AS n_records
FROM feed_pages
LEFT JOIN good_pages USING (city, page_id)
WHERE city IN ('NYC', 'LA')
GROUP BY 1, 2
