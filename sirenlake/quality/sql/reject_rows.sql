SELECT 'NYC' AS city, seq, reason FROM nyc_candidates WHERE origin = 'raw' AND reason IS NOT NULL
UNION ALL
SELECT 'LA', seq, reason FROM la_candidates WHERE origin = 'raw' AND reason IS NOT NULL
