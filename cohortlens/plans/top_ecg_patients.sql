-- The 20 patients with the most distinct ECGs.
WITH per AS (
  SELECT CPR, count(DISTINCT ECG_ID) AS ecgs, count(*) AS rows FROM ecg GROUP BY CPR
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY ecgs DESC, rows DESC, CPR ASC NULLS LAST) AS rk FROM per
)
SELECT CAST(rk AS INTEGER) AS rank, CPR, ecgs, rows,
       rows / (SELECT count(*) FROM ecg) AS share
FROM ranked WHERE rk <= 20
