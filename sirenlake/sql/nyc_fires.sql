-- The accepted rows of nyc_raw.
SELECT * FROM nyc_candidates WHERE origin = 'raw' AND reason IS NULL
