SELECT
    city,
    batch_no,
    count(*) AS n_raw,
    count(*) - count(origin) AS n_filtered,
    count(reason) AS n_rejected,
    count(origin) - count(reason) AS n_accepted,
    count(reason) / nullif(count(origin), 0) AS reject_share
FROM (
    SELECT 'NYC' AS city, batch_no, origin, reason FROM nyc_raw LEFT JOIN nyc_candidates USING (seq, batch_no)
    UNION ALL
    SELECT 'LA', batch_no, origin, reason FROM la_raw LEFT JOIN la_candidates USING (seq, batch_no)
)
GROUP BY ALL
