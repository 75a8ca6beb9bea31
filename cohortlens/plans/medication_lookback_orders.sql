-- Study-family orders of each index patient placed in the calendar year
-- before the index date, with the calendar-year distance of each order.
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
orders AS (
  SELECT PID, timezone('CET', ORD_DATE) AS ORD_I,
         CAST(timezone('UTC', timezone('CET', ORD_DATE)) AS DATE) AS ORD_D, ATC_CODE
  FROM medication
  WHERE ATC_CODE IS NOT NULL
    AND (starts_with(ATC_CODE, 'A10') OR starts_with(ATC_CODE, 'B01A') OR starts_with(ATC_CODE, 'C01AA05')
         OR starts_with(ATC_CODE, 'C01BD01') OR starts_with(ATC_CODE, 'C03') OR starts_with(ATC_CODE, 'C07')
         OR starts_with(ATC_CODE, 'C08') OR starts_with(ATC_CODE, 'C09') OR starts_with(ATC_CODE, 'C10'))
    AND NOT (starts_with(ATC_CODE, 'A10AB05') OR starts_with(ATC_CODE, 'B01AX')
             OR starts_with(ATC_CODE, 'B01AB') OR starts_with(ATC_CODE, 'B01AC07')
             OR starts_with(ATC_CODE, 'B01AC16') OR starts_with(ATC_CODE, 'B01AC30')
             OR starts_with(ATC_CODE, 'B01AD'))
),
hits AS (
  SELECT i.PID, i.CPR, i.TAVI_YMD, o.ORD_I, o.ORD_D, o.ATC_CODE,
         year(i.TAVI_YMD) - year(o.ORD_D) AS k0, i.TAVI_YMD >= o.ORD_D AS fwd
  FROM idx i JOIN orders o ON i.PID IS NOT DISTINCT FROM o.PID
  WHERE o.ORD_I < timezone('UTC', CAST(i.TAVI_YMD AS TIMESTAMP))
    AND o.ORD_D > make_date(CAST(year(i.TAVI_YMD) - 1 AS BIGINT), month(i.TAVI_YMD), 1)
                  + CAST(day(i.TAVI_YMD) - 1 AS INTEGER)
),
k1 AS (
  SELECT *, CASE WHEN fwd AND make_date(CAST(year(ORD_D) + k0 AS BIGINT), month(ORD_D), 1) + CAST(day(ORD_D) - 1 AS INTEGER) > TAVI_YMD THEN k0 - 1
                 WHEN NOT fwd AND make_date(CAST(year(ORD_D) + k0 AS BIGINT), month(ORD_D), 1) + CAST(day(ORD_D) - 1 AS INTEGER) < TAVI_YMD THEN k0 + 1
                 ELSE k0 END AS k FROM hits
)
SELECT PID, CPR, TAVI_YMD, timezone('UTC', ORD_I) AS ORD_DATE, ATC_CODE,
  k + CASE WHEN fwd THEN 1 ELSE -1 END * abs(
      CAST(TAVI_YMD - (make_date(CAST(year(ORD_D) + k AS BIGINT), month(ORD_D), 1) + CAST(day(ORD_D) - 1 AS INTEGER)) AS DOUBLE)
      / CAST((make_date(CAST(year(ORD_D) + k + CASE WHEN fwd THEN 1 ELSE -1 END AS BIGINT), month(ORD_D), 1) + CAST(day(ORD_D) - 1 AS INTEGER))
             - (make_date(CAST(year(ORD_D) + k AS BIGINT), month(ORD_D), 1) + CAST(day(ORD_D) - 1 AS INTEGER)) AS DOUBLE)) AS years_before
FROM k1
