-- Earliest device date inside a stay per CPR, with that date's own episodes.
WITH bundles AS (
  SELECT PID, CPR, DEV_DATE, list_sort(list(SKS)) AS PROCS
  FROM devices
  WHERE SKS IS NOT NULL AND NOT starts_with(SKS, 'BFCA5') AND NOT starts_with(SKS, 'BFCA9')
  GROUP BY PID, CPR, DEV_DATE
),
stays AS (
  SELECT PID, CPR, timezone('CET', ADM_IN) AS IN_I, timezone('CET', ADM_OUT) AS OUT_I
  FROM (SELECT DISTINCT * FROM admissions)
),
pairs AS (
  SELECT b.PID, b.CPR, b.DEV_DATE, b.PROCS, s.IN_I, s.OUT_I,
         count(*) OVER (PARTITION BY b.CPR, b.DEV_DATE) AS n
  FROM bundles b JOIN stays s
    ON b.PID IS NOT DISTINCT FROM s.PID AND b.CPR IS NOT DISTINCT FROM s.CPR
  WHERE b.DEV_DATE BETWEEN CAST(timezone('UTC', s.IN_I) AS DATE)
                       AND CAST(timezone('UTC', s.OUT_I) AS DATE)
),
firsts AS (SELECT CPR, min(DEV_DATE) AS d FROM pairs GROUP BY CPR),
onfirst AS (
  SELECT p.* FROM pairs p JOIN firsts f ON p.CPR IS NOT DISTINCT FROM f.CPR AND p.DEV_DATE = f.d
),
g AS (
  SELECT *, lag(OUT_I) OVER (PARTITION BY PID, CPR, DEV_DATE, PROCS ORDER BY rn) AS prev_out
  FROM (SELECT *, row_number() OVER (PARTITION BY PID, CPR, DEV_DATE, PROCS ORDER BY IN_I, OUT_I) AS rn
        FROM onfirst)
),
m AS (
  SELECT *, sum(CASE WHEN prev_out IS NULL
                       OR epoch_us(IN_I) - epoch_us(prev_out) >= 10800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY PID, CPR, DEV_DATE, PROCS ORDER BY rn
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM g
)
SELECT PID, CPR, min(IN_I) AS DEV_IN, DEV_DATE, max(OUT_I) AS DEV_OUT, PROCS
FROM m GROUP BY PID, CPR, DEV_DATE, PROCS, ep
