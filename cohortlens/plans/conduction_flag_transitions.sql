-- Bundle-branch block flags on each index patient's last usable ECG dated
-- before the index date and first usable ECG dated after it.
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
paced AS (
  SELECT ECG_ID FROM ecg
  WHERE ECG_NPU = 21106 AND (contains(ECG_TEXT, 'pacet rytme') OR contains(ECG_TEXT, 'acemaker'))
    AND NOT contains(ECG_TEXT, 'nodal pacemaker')
),
usable AS (
  SELECT ECG_ID FROM ecg WHERE ECG_ID IS NOT NULL GROUP BY ECG_ID
  HAVING count(DISTINCT CASE WHEN ECG_NPU IN (16985, 21094, 21095, 21096, 21097, 21098, 21099, 21100, 21101, 21102, 21103, 21104, 21105, 21106, 21107, 21108, 21343) THEN ECG_NPU END) >= 12
),
ecgs AS (
  SELECT DISTINCT x.PID, x.ECG_ID, x.ECG_YMDHMS FROM ecg x
  WHERE x.ECG_ID IN (SELECT ECG_ID FROM usable)
    AND NOT EXISTS (SELECT 1 FROM paced p WHERE p.ECG_ID IS NOT DISTINCT FROM x.ECG_ID)
),
pairs AS (
  SELECT i.CPR, i.PID, i.TAVI_YMD, e.ECG_ID, e.ECG_YMDHMS
  FROM idx i JOIN ecgs e ON i.PID IS NOT DISTINCT FROM e.PID
),
pre AS (
  SELECT CPR, PID, ECG_ID FROM (
    SELECT *, row_number() OVER (PARTITION BY CPR ORDER BY ECG_YMDHMS DESC, ECG_ID ASC) AS rn
    FROM pairs WHERE CAST(ECG_YMDHMS AS DATE) < TAVI_YMD) WHERE rn = 1
),
post AS (
  SELECT CPR, PID, ECG_ID FROM (
    SELECT *, row_number() OVER (PARTITION BY CPR ORDER BY ECG_YMDHMS ASC, ECG_ID ASC) AS rn
    FROM pairs WHERE CAST(ECG_YMDHMS AS DATE) > TAVI_YMD) WHERE rn = 1
),
lines AS (
  SELECT PID, ECG_ID,
    CAST(contains(ECG_TEXT, 'Venstresidigt grenblok') OR contains(ECG_TEXT, 'venstresidigt grenblok')
         OR contains(ECG_TEXT, 'enstre grenblok') AS INTEGER) AS LBBB,
    CAST(contains(ECG_TEXT, 'jresidigt grenblok') OR contains(ECG_TEXT, 'jre grenblok') AS INTEGER) AS RBBB,
    CAST((contains(ECG_TEXT, 'asikul') OR contains(ECG_TEXT, 'ascikul'))
         AND contains(ECG_TEXT, 'nteriort') AS INTEGER) AS LAFB,
    CAST((contains(ECG_TEXT, 'asikul') OR contains(ECG_TEXT, 'ascikul'))
         AND NOT contains(ECG_TEXT, 'nteriort') AS INTEGER) AS LPFB
  FROM ecg WHERE ECG_NPU = 21106 AND ECG_TEXT IS NOT NULL
),
flags AS (
  SELECT PID, ECG_ID, max(LBBB) AS LBBB, max(RBBB) AS RBBB
  FROM lines GROUP BY PID, ECG_ID
  HAVING max(LBBB) + max(RBBB) + max(LAFB) + max(LPFB) > 0
)
SELECT i.PID, i.CPR, a.ECG_ID AS pre_ECG_ID, b.ECG_ID AS post_ECG_ID,
  CAST(CASE WHEN a.ECG_ID IS NOT NULL THEN coalesce(fa.LBBB, 0) END AS INTEGER) AS LBBB_pre,
  CAST(CASE WHEN b.ECG_ID IS NOT NULL THEN coalesce(fb.LBBB, 0) END AS INTEGER) AS LBBB_post,
  CAST(CASE WHEN a.ECG_ID IS NOT NULL THEN coalesce(fa.RBBB, 0) END AS INTEGER) AS RBBB_pre,
  CAST(CASE WHEN b.ECG_ID IS NOT NULL THEN coalesce(fb.RBBB, 0) END AS INTEGER) AS RBBB_post
FROM idx i
LEFT JOIN pre a ON i.CPR IS NOT DISTINCT FROM a.CPR
LEFT JOIN post b ON i.CPR IS NOT DISTINCT FROM b.CPR
LEFT JOIN flags fa ON a.PID IS NOT DISTINCT FROM fa.PID AND a.ECG_ID = fa.ECG_ID
LEFT JOIN flags fb ON b.PID IS NOT DISTINCT FROM fb.PID AND b.ECG_ID = fb.ECG_ID
