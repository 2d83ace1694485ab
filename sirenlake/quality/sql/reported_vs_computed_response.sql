SELECT
    seq,
    nyc_fires.incident_number,
    seconds AS reported_seconds,
    (arrival_ms - call_ms) / 1000 AS computed_seconds,
    computed_seconds - seconds AS gap_seconds
FROM nyc_fires
JOIN nyc_calls USING (seq)
WHERE abs(round(gap_seconds, 9)) > 1
