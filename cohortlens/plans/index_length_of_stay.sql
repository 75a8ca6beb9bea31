-- Index episode length in fractional days per index year.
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
los AS (
  SELECT year(TAVI_YMD) AS yr, CPR,
         (epoch_us(TAVI_OUT) - epoch_us(TAVI_IN)) / 86400000000.0 AS d
  FROM episodes
)
SELECT CAST(yr AS INTEGER) AS year, count(*) AS episodes,
       count(DISTINCT CPR) + max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END) AS patients,
       avg(d) AS mean_los, CASE WHEN count(*) >= 2 THEN stddev_samp(d) END AS sd_los,
       min(d) AS min_los, max(d) AS max_los
FROM los GROUP BY yr
