-- One kept device pair per CPR, widened to merged episodes (3-hour rule)
-- of the stays of its PID that matched several device pairs.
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
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CPR
                                 ORDER BY n, IN_I, DEV_DATE NULLS LAST, OUT_I, PID NULLS LAST) AS rn
    FROM pairs) WHERE rn = 1
),
dgaps AS (
  SELECT PID, IN_I, OUT_I, rn, lag(OUT_I) OVER (PARTITION BY PID ORDER BY rn) AS prev_out
  FROM (SELECT *, row_number() OVER (PARTITION BY PID ORDER BY IN_I, OUT_I) AS rn
        FROM pairs WHERE n > 1)
),
dmarked AS (
  SELECT *, sum(CASE WHEN prev_out IS NULL
                       OR epoch_us(IN_I) - epoch_us(prev_out) >= 10800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY PID ORDER BY rn
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM dgaps
),
dep AS (SELECT PID, ep, min(IN_I) AS EP_IN, max(OUT_I) AS EP_OUT FROM dmarked GROUP BY PID, ep),
device_episodes AS (
  SELECT k.PID, k.CPR, coalesce(d.EP_IN, k.IN_I) AS DEV_IN, k.DEV_DATE,
         coalesce(d.EP_OUT, k.OUT_I) AS DEV_OUT, k.PROCS
  FROM kept k LEFT JOIN dep d ON k.PID IS NOT DISTINCT FROM d.PID
)
SELECT PID, CPR, DEV_IN, DEV_DATE, DEV_OUT, PROCS FROM device_episodes
