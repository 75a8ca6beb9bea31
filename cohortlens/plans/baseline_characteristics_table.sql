-- Table 1: age, sex and prior medication by pacing group and overall.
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
exposed AS (
  SELECT DISTINCT a.PID,
    CASE WHEN starts_with(m.ATC_CODE, 'C07') THEN 'BB' WHEN starts_with(m.ATC_CODE, 'C01AA05') THEN 'Digoxin'
         WHEN starts_with(m.ATC_CODE, 'C01BD01') THEN 'Amiodarone' END AS cls
  FROM (SELECT DISTINCT PID, TAVI_YMD FROM cohort) a
  JOIN medication m ON a.PID IS NOT DISTINCT FROM m.PID
  WHERE (starts_with(m.ATC_CODE, 'C07') OR starts_with(m.ATC_CODE, 'C01AA05') OR starts_with(m.ATC_CODE, 'C01BD01'))
    AND timezone('CET', m.ORD_DATE) < timezone('UTC', CAST(a.TAVI_YMD AS TIMESTAMP))
    AND CAST(timezone('UTC', timezone('CET', m.ORD_DATE)) AS DATE)
        > make_date(CAST(year(a.TAVI_YMD) - 1 AS BIGINT), month(a.TAVI_YMD), 1) + CAST(day(a.TAVI_YMD) - 1 AS INTEGER)
),
exposure AS (
  SELECT PID, CAST(max(CASE WHEN cls = 'BB' THEN 1 ELSE 0 END) AS INTEGER) AS BB,
         CAST(max(CASE WHEN cls = 'Digoxin' THEN 1 ELSE 0 END) AS INTEGER) AS Digoxin,
         CAST(max(CASE WHEN cls = 'Amiodarone' THEN 1 ELSE 0 END) AS INTEGER) AS Amiodarone
  FROM exposed GROUP BY PID
),
base AS (
  SELECT c.PID, c."GROUP", c.DOB, c.TAVI_YMD, year(c.TAVI_YMD) - year(c.DOB) AS k0, c.TAVI_YMD >= c.DOB AS fwd,
         CASE WHEN c.SEX = 'Mand' THEN 1 WHEN c.SEX = 'Kvinde' THEN 0 END AS MALE,
         coalesce(e.BB, 0) AS BB, coalesce(e.Digoxin, 0) AS Digoxin, coalesce(e.Amiodarone, 0) AS Amiodarone
  FROM cohort c LEFT JOIN exposure e ON c.PID IS NOT DISTINCT FROM e.PID
),
k1 AS (
  SELECT *, CASE WHEN fwd AND make_date(CAST(year(DOB) + k0 AS BIGINT), month(DOB), 1) + CAST(day(DOB) - 1 AS INTEGER) > TAVI_YMD THEN k0 - 1
                 WHEN NOT fwd AND make_date(CAST(year(DOB) + k0 AS BIGINT), month(DOB), 1) + CAST(day(DOB) - 1 AS INTEGER) < TAVI_YMD THEN k0 + 1
                 ELSE k0 END AS k FROM base
),
aged AS (
  SELECT *, k + CASE WHEN fwd THEN 1 ELSE -1 END * abs(
      CAST(TAVI_YMD - (make_date(CAST(year(DOB) + k AS BIGINT), month(DOB), 1) + CAST(day(DOB) - 1 AS INTEGER)) AS DOUBLE)
      / CAST((make_date(CAST(year(DOB) + k + CASE WHEN fwd THEN 1 ELSE -1 END AS BIGINT), month(DOB), 1) + CAST(day(DOB) - 1 AS INTEGER))
             - (make_date(CAST(year(DOB) + k AS BIGINT), month(DOB), 1) + CAST(day(DOB) - 1 AS INTEGER)) AS DOUBLE)) AS AGE
  FROM k1
),
per AS (
  SELECT "GROUP" AS g, CASE WHEN count(AGE) = count(*) THEN avg(AGE) END AS mean_age,
    CASE WHEN count(AGE) = count(*) THEN stddev_samp(AGE) END AS sd_age,
    count(*) AS n,
    CASE WHEN count(MALE) = count(*) THEN sum(MALE) END AS n_male,
    CAST(CASE WHEN count(MALE) = count(*) THEN sum(MALE) END AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS frac_m,
    CASE WHEN count(BB) = count(*) THEN sum(BB) END AS bb,
    CAST(CASE WHEN count(BB) = count(*) THEN sum(BB) END AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS frac_bb,
    CASE WHEN count(Digoxin) = count(*) THEN sum(Digoxin) END AS dig,
    CAST(CASE WHEN count(Digoxin) = count(*) THEN sum(Digoxin) END AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS frac_dig,
    CASE WHEN count(Amiodarone) = count(*) THEN sum(Amiodarone) END AS am,
    CAST(CASE WHEN count(Amiodarone) = count(*) THEN sum(Amiodarone) END AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS am_frac
  FROM aged GROUP BY "GROUP"
  UNION ALL
  SELECT 'All', CASE WHEN count(AGE) = count(*) THEN avg(AGE) END AS mean_age,
    CASE WHEN count(AGE) = count(*) THEN stddev_samp(AGE) END AS sd_age,
    count(*) AS n,
    CASE WHEN count(MALE) = count(*) THEN sum(MALE) END AS n_male,
    CAST(CASE WHEN count(MALE) = count(*) THEN sum(MALE) END AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS frac_m,
    CASE WHEN count(BB) = count(*) THEN sum(BB) END AS bb,
    CAST(CASE WHEN count(BB) = count(*) THEN sum(BB) END AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS frac_bb,
    CASE WHEN count(Digoxin) = count(*) THEN sum(Digoxin) END AS dig,
    CAST(CASE WHEN count(Digoxin) = count(*) THEN sum(Digoxin) END AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS frac_dig,
    CASE WHEN count(Amiodarone) = count(*) THEN sum(Amiodarone) END AS am,
    CAST(CASE WHEN count(Amiodarone) = count(*) THEN sum(Amiodarone) END AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS am_frac
  FROM aged
),
longv AS (
  SELECT 0 AS o, 'mean_age' AS name, g, CAST(mean_age AS DOUBLE) AS v FROM per
  UNION ALL SELECT 1 AS o, 'sd_age' AS name, g, CAST(sd_age AS DOUBLE) AS v FROM per
  UNION ALL SELECT 2 AS o, 'n' AS name, g, CAST(n AS DOUBLE) AS v FROM per
  UNION ALL SELECT 3 AS o, 'n_male' AS name, g, CAST(n_male AS DOUBLE) AS v FROM per
  UNION ALL SELECT 4 AS o, 'frac_m' AS name, g, CAST(frac_m AS DOUBLE) AS v FROM per
  UNION ALL SELECT 5 AS o, 'bb' AS name, g, CAST(bb AS DOUBLE) AS v FROM per
  UNION ALL SELECT 6 AS o, 'frac_bb' AS name, g, CAST(frac_bb AS DOUBLE) AS v FROM per
  UNION ALL SELECT 7 AS o, 'dig' AS name, g, CAST(dig AS DOUBLE) AS v FROM per
  UNION ALL SELECT 8 AS o, 'frac_dig' AS name, g, CAST(frac_dig AS DOUBLE) AS v FROM per
  UNION ALL SELECT 9 AS o, 'am' AS name, g, CAST(am AS DOUBLE) AS v FROM per
  UNION ALL SELECT 10 AS o, 'am_frac' AS name, g, CAST(am_frac AS DOUBLE) AS v FROM per
)
SELECT name,
       round_even(max(v) FILTER (WHERE g = 'Early'), 3) AS Early,
       round_even(max(v) FILTER (WHERE g = 'Late'), 3) AS Late,
       round_even(max(v) FILTER (WHERE g = 'None'), 3) AS None,
       round_even(max(v) FILTER (WHERE g = 'All'), 3) AS "All"
FROM longv GROUP BY o, name ORDER BY o
