-- The accepted rows of la_raw.
SELECT * FROM la_candidates WHERE origin = 'raw' AND reason IS NULL
