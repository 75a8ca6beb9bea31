-- Patients and rows remaining or removed at each selection step of the
-- study; distinct counts treat null as a value.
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
),
stays AS (
  SELECT PID, CPR, timezone('CET', ADM_IN) AS IN_I, timezone('CET', ADM_OUT) AS OUT_I
  FROM (SELECT DISTINCT * FROM admissions)
),
matched AS (
  SELECT i.PID, i.CPR, i.TAVI_YMD, s.IN_I, s.OUT_I
  FROM idx i JOIN stays s
    ON i.PID IS NOT DISTINCT FROM s.PID AND i.CPR IS NOT DISTINCT FROM s.CPR
  WHERE i.TAVI_YMD BETWEEN CAST(timezone('UTC', s.IN_I) AS DATE)
                       AND CAST(timezone('UTC', s.OUT_I) AS DATE)
),
gaps AS (
  SELECT *, lag(OUT_I) OVER (PARTITION BY PID, CPR, TAVI_YMD ORDER BY rn) AS prev_out
  FROM (SELECT *, row_number() OVER (PARTITION BY PID, CPR, TAVI_YMD ORDER BY IN_I, OUT_I) AS rn
        FROM matched)
),
marked AS (
  SELECT *, sum(CASE WHEN prev_out IS NULL
                       OR epoch_us(IN_I) - epoch_us(prev_out) >= 18000000000
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY PID, CPR, TAVI_YMD ORDER BY rn
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM gaps
),
episodes AS (
  SELECT DISTINCT PID, CPR, min(IN_I) AS TAVI_IN, TAVI_YMD, max(OUT_I) AS TAVI_OUT
  FROM marked GROUP BY PID, CPR, TAVI_YMD, ep
),
bundles AS (
  SELECT PID, CPR, DEV_DATE, list_sort(list(SKS)) AS PROCS
  FROM devices
  WHERE SKS IS NOT NULL AND NOT starts_with(SKS, 'BFCA5') AND NOT starts_with(SKS, 'BFCA9')
  GROUP BY PID, CPR, DEV_DATE
),
pairs AS (
  SELECT b.PID, b.CPR, b.DEV_DATE, b.PROCS, s.IN_I, s.OUT_I,
         count(*) OVER (PARTITION BY b.CPR, b.DEV_DATE) AS n
  FROM bundles b JOIN stays s
    ON b.PID IS NOT DISTINCT FROM s.PID AND b.CPR IS NOT DISTINCT FROM s.CPR
  WHERE b.DEV_DATE BETWEEN CAST(timezone('UTC', s.IN_I) AS DATE)
                       AND CAST(timezone('UTC', s.OUT_I) AS DATE)
),
dkept AS (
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
  FROM dkept k LEFT JOIN dep d ON k.PID IS NOT DISTINCT FROM d.PID
),
timing AS (
  SELECT e.PID, e.CPR, e.TAVI_IN, e.TAVI_YMD, e.TAVI_OUT, d.DEV_IN, d.DEV_DATE, d.DEV_OUT,
    CASE WHEN d.DEV_OUT < e.TAVI_IN OR d.DEV_DATE < e.TAVI_YMD THEN 'Known'
         WHEN (epoch_us(d.DEV_IN) - epoch_us(e.TAVI_OUT)) / 86400000000.0 > 0
          AND (epoch_us(d.DEV_IN) - epoch_us(e.TAVI_OUT)) / 86400000000.0 <= 30 THEN 'Late'
         WHEN d.DEV_DATE = e.TAVI_YMD THEN 'Early'
         WHEN timezone('UTC', CAST(d.DEV_DATE AS TIMESTAMP)) BETWEEN timezone('UTC', CAST(e.TAVI_YMD AS TIMESTAMP))
                                                              AND e.TAVI_OUT THEN 'Early'
         WHEN (epoch_us(d.DEV_IN) - epoch_us(e.TAVI_OUT)) / 86400000000.0 > 30 THEN 'Censored'
    END AS "GROUP"
  FROM episodes e JOIN device_episodes d
    ON e.PID IS NOT DISTINCT FROM d.PID AND e.CPR IS NOT DISTINCT FROM d.CPR
),
paced AS (
  SELECT PID, ECG_ID, ECG_YMDHMS FROM ecg
  WHERE ECG_NPU = 21106 AND (contains(ECG_TEXT, 'pacet rytme') OR contains(ECG_TEXT, 'acemaker'))
    AND NOT contains(ECG_TEXT, 'nodal pacemaker')
),
prior_paced AS (
  SELECT p.PID, p.ECG_ID, p.ECG_YMDHMS, e.TAVI_YMD FROM paced p JOIN episodes e
    ON p.PID IS NOT DISTINCT FROM e.PID
  WHERE CAST(p.ECG_YMDHMS AS DATE) < e.TAVI_YMD
),
pre_washout AS (
  SELECT e.PID, e.CPR, e.TAVI_YMD, t.DEV_DATE, e.TAVI_OUT,
         CASE WHEN t."GROUP" IS NULL OR t."GROUP" = 'Censored' THEN 'None' ELSE t."GROUP" END AS "GROUP"
  FROM episodes e LEFT JOIN timing t
    ON e.PID IS NOT DISTINCT FROM t.PID AND e.CPR IS NOT DISTINCT FROM t.CPR
),
kept AS (
  SELECT * FROM pre_washout w
  WHERE "GROUP" <> 'Known'
    AND NOT EXISTS (SELECT 1 FROM prior_paced p WHERE p.PID IS NOT DISTINCT FROM w.PID)
),
demo AS (SELECT DISTINCT PID, DOB, DOD, SEX FROM population),
cohort AS (
  SELECT k.PID, k.CPR, k.TAVI_YMD, k.DEV_DATE, k.TAVI_OUT, k."GROUP", d.DOB, d.DOD, d.SEX
  FROM kept k LEFT JOIN demo d ON k.PID IS NOT DISTINCT FROM d.PID
)
SELECT 'avr_patients' AS label, CAST((SELECT count(DISTINCT CPR) + coalesce(max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END), 0) FROM population) AS BIGINT) AS n
UNION ALL
SELECT 'tavi_patients' AS label, CAST((SELECT count(DISTINCT CPR) + coalesce(max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END), 0) FROM population WHERE starts_with(AVR_SKS, 'KFMD14')) AS BIGINT) AS n
UNION ALL
SELECT 'viv_excluded' AS label, CAST((SELECT count(DISTINCT PID) + coalesce(max(CASE WHEN PID IS NULL THEN 1 ELSE 0 END), 0) FROM population p WHERE starts_with(AVR_SKS, 'KFMD14')
     AND NOT EXISTS (SELECT 1 FROM idx i WHERE i.PID IS NOT DISTINCT FROM p.PID)) AS BIGINT) AS n
UNION ALL
SELECT 'no_index_stay' AS label, CAST((SELECT count(DISTINCT CPR) + coalesce(max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END), 0) FROM idx i
     WHERE NOT EXISTS (SELECT 1 FROM episodes e WHERE e.CPR IS NOT DISTINCT FROM i.CPR)) AS BIGINT) AS n
UNION ALL
SELECT 'no_device_stay' AS label, CAST((SELECT count(DISTINCT CPR) + coalesce(max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END), 0) FROM bundles b
     WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.PID IS NOT DISTINCT FROM b.PID)) AS BIGINT) AS n
UNION ALL
SELECT 'timing_Known' AS label, CAST((SELECT count(*) FROM timing WHERE "GROUP" = 'Known') AS BIGINT) AS n
UNION ALL
SELECT 'timing_Early' AS label, CAST((SELECT count(*) FROM timing WHERE "GROUP" = 'Early') AS BIGINT) AS n
UNION ALL
SELECT 'timing_Late' AS label, CAST((SELECT count(*) FROM timing WHERE "GROUP" = 'Late') AS BIGINT) AS n
UNION ALL
SELECT 'timing_Censored' AS label, CAST((SELECT count(*) FROM timing WHERE "GROUP" = 'Censored') AS BIGINT) AS n
UNION ALL
SELECT 'timing_null' AS label, CAST((SELECT count(*) FROM timing WHERE "GROUP" IS NULL) AS BIGINT) AS n
UNION ALL
SELECT 'prior_paced_ecg' AS label, CAST((SELECT count(DISTINCT PID) + coalesce(max(CASE WHEN PID IS NULL THEN 1 ELSE 0 END), 0) FROM pre_washout w WHERE "GROUP" <> 'Known'
     AND EXISTS (SELECT 1 FROM prior_paced p WHERE p.PID IS NOT DISTINCT FROM w.PID)) AS BIGINT) AS n
UNION ALL
SELECT 'cohort_Early' AS label, CAST((SELECT count(*) FROM cohort WHERE "GROUP" = 'Early') AS BIGINT) AS n
UNION ALL
SELECT 'cohort_Late' AS label, CAST((SELECT count(*) FROM cohort WHERE "GROUP" = 'Late') AS BIGINT) AS n
UNION ALL
SELECT 'cohort_None' AS label, CAST((SELECT count(*) FROM cohort WHERE "GROUP" = 'None') AS BIGINT) AS n
UNION ALL
SELECT 'cohort_patients' AS label, CAST((SELECT count(DISTINCT PID) + coalesce(max(CASE WHEN PID IS NULL THEN 1 ELSE 0 END), 0) FROM cohort) AS BIGINT) AS n
