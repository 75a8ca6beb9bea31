-- Age in calendar years at the index date: whole anniversaries plus the
-- elapsed share of the next anniversary year (29 February rolls to 1 March).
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
demo AS (SELECT DISTINCT PID, DOB, SEX FROM population),
j AS (
  SELECT i.PID, i.CPR, i.TAVI_YMD, d.DOB, d.SEX
  FROM idx i LEFT JOIN demo d ON i.PID IS NOT DISTINCT FROM d.PID
),
k0 AS (
  SELECT *, year(TAVI_YMD) - year(DOB) AS k0, TAVI_YMD >= DOB AS fwd FROM j
),
k1 AS (
  SELECT *,
    CASE WHEN fwd AND make_date(CAST(year(DOB) + k0 AS BIGINT), month(DOB), 1)
                      + CAST(day(DOB) - 1 AS INTEGER) > TAVI_YMD THEN k0 - 1
         WHEN NOT fwd AND make_date(CAST(year(DOB) + k0 AS BIGINT), month(DOB), 1)
                      + CAST(day(DOB) - 1 AS INTEGER) < TAVI_YMD THEN k0 + 1
         ELSE k0 END AS k
  FROM k0
),
ann AS (
  SELECT *,
    make_date(CAST(year(DOB) + k AS BIGINT), month(DOB), 1) + CAST(day(DOB) - 1 AS INTEGER) AS a_prev,
    make_date(CAST(year(DOB) + k + CASE WHEN fwd THEN 1 ELSE -1 END AS BIGINT), month(DOB), 1)
      + CAST(day(DOB) - 1 AS INTEGER) AS a_next
  FROM k1
)
SELECT PID, CPR, TAVI_YMD, DOB, SEX,
       k + CASE WHEN fwd THEN 1 ELSE -1 END
           * abs(CAST(TAVI_YMD - a_prev AS DOUBLE) / CAST(a_next - a_prev AS DOUBLE)) AS AGE,
       CASE WHEN SEX = 'Mand' THEN 1 WHEN SEX = 'Kvinde' THEN 0 END AS MALE
FROM ann
