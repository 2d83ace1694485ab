WITH kept AS (
    SELECT seq, alarm_box_number, call_ms
    FROM nyc_calls
    SEMI JOIN nyc_fires USING (seq)
    WHERE call_ms IS NOT NULL AND alarm_box_number IS NOT NULL AND incident_number IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY incident_number)
)
SELECT
    seq,
    alarm_box_number,
    row_number() OVER box AS fire_no,
    lag(seq) OVER box AS previous_seq,
    (call_ms - lag(call_ms) OVER box) / 1000 AS gap_seconds
FROM kept
WINDOW box AS (PARTITION BY alarm_box_number ORDER BY call_ms, seq)
