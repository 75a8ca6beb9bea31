-- Kept device codes per patient-day, sorted, repeats kept.
WITH bundles AS (
  SELECT PID, CPR, DEV_DATE, list_sort(list(SKS)) AS PROCS
  FROM devices
  WHERE SKS IS NOT NULL AND NOT starts_with(SKS, 'BFCA5') AND NOT starts_with(SKS, 'BFCA9')
  GROUP BY PID, CPR, DEV_DATE
)
SELECT PID, CPR, DEV_DATE, PROCS, CAST(len(PROCS) AS INTEGER) AS n_codes FROM bundles
