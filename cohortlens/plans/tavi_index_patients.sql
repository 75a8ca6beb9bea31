-- Index patients: per CPR the earliest procedure (ties by code), kept when
-- its code contains the TAVI code; dated by the UTC date of the CET time.
WITH ranked AS (
  SELECT PID, CPR, PROC_YMD, AVR_SKS,
         row_number() OVER (PARTITION BY CPR
                            ORDER BY PROC_YMD ASC NULLS LAST, AVR_SKS ASC NULLS LAST,
                                     PID ASC NULLS LAST) AS rn
  FROM population
),
idx AS (
  SELECT PID, CPR, CAST(timezone('UTC', timezone('CET', PROC_YMD)) AS DATE) AS TAVI_YMD
  FROM ranked
  WHERE rn = 1 AND contains(AVR_SKS, 'KFMD14')
)
SELECT PID, CPR, TAVI_YMD FROM idx
