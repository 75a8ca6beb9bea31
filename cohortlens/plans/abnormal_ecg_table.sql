-- Table 3: abnormal chosen ECG by pacing group and overall.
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
),
usable AS (
  SELECT ECG_ID FROM ecg WHERE ECG_ID IS NOT NULL AND PID IN (SELECT PID FROM cohort) GROUP BY ECG_ID
  HAVING count(DISTINCT CASE WHEN ECG_NPU IN (16985, 21094, 21095, 21096, 21097, 21098, 21099, 21100, 21101, 21102, 21103, 21104, 21105, 21106, 21107, 21108, 21343) THEN ECG_NPU END) >= 12
),
cand AS (
  SELECT DISTINCT x.PID, x.ECG_ID, timezone('CET', x.ECG_YMDHMS) AS ECG_I,
         CAST(timezone('UTC', timezone('CET', x.ECG_YMDHMS)) AS DATE) AS ECG_D
  FROM ecg x
  WHERE x.PID IN (SELECT PID FROM cohort) AND x.ECG_ID IN (SELECT ECG_ID FROM usable)
    AND NOT EXISTS (SELECT 1 FROM paced p WHERE p.ECG_ID IS NOT DISTINCT FROM x.ECG_ID)
),
crow AS (
  SELECT DISTINCT PID, "GROUP", TAVI_YMD, DEV_DATE, TAVI_OUT,
         timezone('CET', CAST(timezone('UTC', TAVI_OUT) AS TIMESTAMP)) AS D
  FROM cohort
),
tagged AS (
  SELECT c.PID, c.ECG_ID, c.ECG_I, 'a' AS branch FROM cand c JOIN crow r ON c.PID IS NOT DISTINCT FROM r.PID
  WHERE r."GROUP" <> 'Early'
    AND timezone('UTC', CAST(c.ECG_D AS TIMESTAMP)) BETWEEN timezone('UTC', CAST(r.TAVI_YMD AS TIMESTAMP)) AND r.D
    AND c.ECG_I < r.D
  UNION
  SELECT c.PID, c.ECG_ID, c.ECG_I, 'b' FROM cand c JOIN crow r ON c.PID IS NOT DISTINCT FROM r.PID
  WHERE r."GROUP" = 'Early' AND r.DEV_DATE <> r.TAVI_YMD AND c.ECG_D BETWEEN r.TAVI_YMD AND r.DEV_DATE
  UNION
  SELECT c.PID, c.ECG_ID, c.ECG_I, 'c' FROM cand c JOIN crow r ON c.PID IS NOT DISTINCT FROM r.PID
  WHERE r.DEV_DATE = r.TAVI_YMD AND c.ECG_D = r.TAVI_YMD
),
picked AS (
  SELECT DISTINCT PID, ECG_ID FROM (
    SELECT *, row_number() OVER (PARTITION BY PID, branch ORDER BY ECG_I, ECG_ID) AS rn FROM tagged
  ) WHERE rn = 1
),
chosen_rows AS (
  SELECT x.* FROM ecg x JOIN picked p ON x.PID IS NOT DISTINCT FROM p.PID AND x.ECG_ID IS NOT DISTINCT FROM p.ECG_ID
),
wide AS (
  SELECT PID, ECG_ID,
       CASE WHEN max(CASE WHEN ECG_NPU = 16985 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 16985 THEN ECG_TEXT END) ELSE 'TX' END AS x16985,
       CASE WHEN max(CASE WHEN ECG_NPU = 21094 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21094 THEN ECG_TEXT END) ELSE 'TX' END AS x21094,
       CASE WHEN max(CASE WHEN ECG_NPU = 21095 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21095 THEN ECG_TEXT END) ELSE 'TX' END AS x21095,
       CASE WHEN max(CASE WHEN ECG_NPU = 21096 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21096 THEN ECG_TEXT END) ELSE 'TX' END AS x21096,
       CASE WHEN max(CASE WHEN ECG_NPU = 21097 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21097 THEN ECG_TEXT END) ELSE 'TX' END AS x21097,
       CASE WHEN max(CASE WHEN ECG_NPU = 21098 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21098 THEN ECG_TEXT END) ELSE 'TX' END AS x21098,
       CASE WHEN max(CASE WHEN ECG_NPU = 21099 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21099 THEN ECG_TEXT END) ELSE 'TX' END AS x21099,
       CASE WHEN max(CASE WHEN ECG_NPU = 21100 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21100 THEN ECG_TEXT END) ELSE 'TX' END AS x21100,
       CASE WHEN max(CASE WHEN ECG_NPU = 21101 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21101 THEN ECG_TEXT END) ELSE 'TX' END AS x21101,
       CASE WHEN max(CASE WHEN ECG_NPU = 21102 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21102 THEN ECG_TEXT END) ELSE 'TX' END AS x21102,
       CASE WHEN max(CASE WHEN ECG_NPU = 21103 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21103 THEN ECG_TEXT END) ELSE 'TX' END AS x21103,
       CASE WHEN max(CASE WHEN ECG_NPU = 21104 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21104 THEN ECG_TEXT END) ELSE 'TX' END AS x21104,
       CASE WHEN max(CASE WHEN ECG_NPU = 21105 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21105 THEN ECG_TEXT END) ELSE 'TX' END AS x21105,
       CASE WHEN max(CASE WHEN ECG_NPU = 21106 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21106 THEN ECG_TEXT END) ELSE 'TX' END AS x21106,
       CASE WHEN max(CASE WHEN ECG_NPU = 21107 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21107 THEN ECG_TEXT END) ELSE 'TX' END AS x21107,
       CASE WHEN max(CASE WHEN ECG_NPU = 21108 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21108 THEN ECG_TEXT END) ELSE 'TX' END AS x21108,
       CASE WHEN max(CASE WHEN ECG_NPU = 21343 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21343 THEN ECG_TEXT END) ELSE 'TX' END AS x21343
  FROM chosen_rows GROUP BY PID, ECG_ID
),
flags AS (
  SELECT PID, ECG_ID, max(LBBB) AS LBBB, max(RBBB) AS RBBB, max(LAFB) AS LAFB, max(LPFB) AS LPFB FROM (
    SELECT PID, ECG_ID,
      CAST(contains(ECG_TEXT, 'Venstresidigt grenblok') OR contains(ECG_TEXT, 'venstresidigt grenblok')
           OR contains(ECG_TEXT, 'enstre grenblok') AS INTEGER) AS LBBB,
      CAST(contains(ECG_TEXT, 'jresidigt grenblok') OR contains(ECG_TEXT, 'jre grenblok') AS INTEGER) AS RBBB,
      CAST((contains(ECG_TEXT, 'asikul') OR contains(ECG_TEXT, 'ascikul')) AND contains(ECG_TEXT, 'nteriort') AS INTEGER) AS LAFB,
      CAST((contains(ECG_TEXT, 'asikul') OR contains(ECG_TEXT, 'ascikul')) AND NOT contains(ECG_TEXT, 'nteriort') AS INTEGER) AS LPFB
    FROM ecg WHERE ECG_NPU = 21106 AND ECG_TEXT IS NOT NULL)
  GROUP BY PID, ECG_ID HAVING max(LBBB) + max(RBBB) + max(LAFB) + max(LPFB) > 0
),
findings AS (
  SELECT c.PID, c."GROUP", w.ECG_ID,
    CASE WHEN CASE WHEN regexp_matches(w.x21094, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$') THEN CAST(trim(w.x21094) AS DOUBLE) END < 50 THEN 1 WHEN CASE WHEN regexp_matches(w.x21094, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$') THEN CAST(trim(w.x21094) AS DOUBLE) END >= 50 THEN 0 END AS Brady,
    CASE WHEN CASE WHEN regexp_matches(w.x21095, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$') THEN CAST(trim(w.x21095) AS DOUBLE) END > 240 THEN 1 WHEN CASE WHEN regexp_matches(w.x21095, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$') THEN CAST(trim(w.x21095) AS DOUBLE) END <= 240 THEN 0 END AS AVB,
    CASE WHEN CASE WHEN regexp_matches(w.x21096, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$') THEN CAST(trim(w.x21096) AS DOUBLE) END > 120 THEN 1 WHEN CASE WHEN regexp_matches(w.x21096, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$') THEN CAST(trim(w.x21096) AS DOUBLE) END <= 120 THEN 0 END AS BBB,
    CAST(coalesce(f.LBBB, CASE WHEN w.ECG_ID IS NOT NULL THEN 0 END) AS INTEGER) AS LBBB,
    CAST(coalesce(f.RBBB, CASE WHEN w.ECG_ID IS NOT NULL THEN 0 END) AS INTEGER) AS RBBB,
    CAST(coalesce(f.LAFB, CASE WHEN w.ECG_ID IS NOT NULL THEN 0 END) AS INTEGER) AS LAFB,
    CAST(coalesce(f.LPFB, CASE WHEN w.ECG_ID IS NOT NULL THEN 0 END) AS INTEGER) AS LPFB
  FROM cohort c
  LEFT JOIN wide w ON c.PID IS NOT DISTINCT FROM w.PID
  LEFT JOIN flags f ON w.ECG_ID = f.ECG_ID
),
abnormal AS (
  SELECT PID, "GROUP",
    CASE WHEN Brady + coalesce(AVB, 0) + BBB >= 1 THEN 1 WHEN Brady + coalesce(AVB, 0) + BBB < 1 THEN 0 END AS ABN
  FROM findings WHERE ECG_ID IS NOT NULL
),
per AS (
  SELECT "GROUP" AS g, CASE WHEN count(ABN) = count(*) THEN sum(ABN) END AS abn,
    count(*) AS n,
    CAST(CASE WHEN count(ABN) = count(*) THEN sum(ABN) END AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS abn_frac,
    count(*) - CASE WHEN count(ABN) = count(*) THEN sum(ABN) END AS norm,
    CAST(count(*) - CASE WHEN count(ABN) = count(*) THEN sum(ABN) END AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS norm_frac
  FROM abnormal GROUP BY "GROUP"
  UNION ALL
  SELECT 'All', CASE WHEN count(ABN) = count(*) THEN sum(ABN) END AS abn,
    count(*) AS n,
    CAST(CASE WHEN count(ABN) = count(*) THEN sum(ABN) END AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS abn_frac,
    count(*) - CASE WHEN count(ABN) = count(*) THEN sum(ABN) END AS norm,
    CAST(count(*) - CASE WHEN count(ABN) = count(*) THEN sum(ABN) END AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS norm_frac
  FROM abnormal
),
longv AS (
  SELECT 0 AS o, 'abn' AS name, g, CAST(abn AS DOUBLE) AS v FROM per
  UNION ALL SELECT 1 AS o, 'n' AS name, g, CAST(n AS DOUBLE) AS v FROM per
  UNION ALL SELECT 2 AS o, 'abn_frac' AS name, g, CAST(abn_frac AS DOUBLE) AS v FROM per
  UNION ALL SELECT 3 AS o, 'norm' AS name, g, CAST(norm AS DOUBLE) AS v FROM per
  UNION ALL SELECT 4 AS o, 'norm_frac' AS name, g, CAST(norm_frac AS DOUBLE) AS v FROM per
)
SELECT name,
       round_even(max(v) FILTER (WHERE g = 'Early'), 3) AS Early,
       round_even(max(v) FILTER (WHERE g = 'Late'), 3) AS Late,
       round_even(max(v) FILTER (WHERE g = 'None'), 3) AS None,
       round_even(max(v) FILTER (WHERE g = 'All'), 3) AS "All"
FROM longv GROUP BY o, name ORDER BY o
