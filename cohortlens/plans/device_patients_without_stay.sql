-- Device patients none of whose kept device days lies in a stay.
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
    AND s.OUT_I >= s.IN_I
)
SELECT CPR, min(PID) AS PID,
       count(DISTINCT DEV_DATE) + max(CASE WHEN DEV_DATE IS NULL THEN 1 ELSE 0 END) AS device_days,
       min(DEV_DATE) AS first_day
FROM bundles b
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.CPR IS NOT DISTINCT FROM b.CPR)
GROUP BY CPR
