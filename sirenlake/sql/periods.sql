-- The twelve two-hour periods and the times at their ends.
SELECT printf('%02d:00', hour) AS opens, printf('%02d:59', hour + 1) AS closes, opens || ' - ' || closes AS label
FROM range(0, 24, 2) AS hours(hour)
