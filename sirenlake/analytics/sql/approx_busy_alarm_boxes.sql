SELECT alarm_box_number, count(*) AS estimated_records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM nyc_raw
WHERE alarm_box_number IS NOT NULL
GROUP BY alarm_box_number
QUALIFY estimated_records >= 0.005 * total_records
