-- Ward stays merged into hospital episodes per CPR (5-hour rule).
WITH s AS (
  SELECT CPR, timezone('CET', ADM_IN) AS IN_I, timezone('CET', ADM_OUT) AS OUT_I
  FROM (SELECT DISTINCT * FROM admissions)
  WHERE CPR IS NOT NULL AND ADM_IN IS NOT NULL AND ADM_OUT IS NOT NULL AND ADM_OUT >= ADM_IN
),
g AS (
  SELECT *, lag(OUT_I) OVER (PARTITION BY CPR ORDER BY rn) AS prev_out
  FROM (SELECT *, row_number() OVER (PARTITION BY CPR ORDER BY IN_I, OUT_I) AS rn FROM s)
),
m AS (
  SELECT *, sum(CASE WHEN prev_out IS NULL OR epoch_us(IN_I) - epoch_us(prev_out) >= 18000000000
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY CPR ORDER BY rn
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM g
)
SELECT CPR, CAST(ep AS INTEGER) AS episode, min(IN_I) AS EP_IN, max(OUT_I) AS EP_OUT, count(*) AS stays
FROM m GROUP BY CPR, ep
