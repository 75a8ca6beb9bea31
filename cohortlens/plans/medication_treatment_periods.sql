WITH orders AS (
    SELECT CPR, ATC_CODE, coalesce(CASE WHEN regexp_full_match(START, '[0-9]{2}-[0-9]{2}-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]')
        THEN try_cast(substr(START, 7, 4) || '-' || substr(START, 4, 2) || '-' || substr(START, 1, 2) AS DATE) END, ORD_DATE::DATE) AS first_day,
        CASE WHEN regexp_full_match(STOP, '[0-9]{2}-[0-9]{2}-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]')
        THEN try_cast(substr(STOP, 7, 4) || '-' || substr(STOP, 4, 2) || '-' || substr(STOP, 1, 2) AS DATE) END AS stop
    FROM (SELECT DISTINCT * FROM medication WHERE CPR IS NOT NULL AND ATC_CODE IS NOT NULL)
), spans AS (
    SELECT CPR, ATC_CODE, first_day, CASE WHEN stop > first_day THEN stop ELSE first_day END AS last_day,
        row_number() OVER (PARTITION BY CPR, ATC_CODE ORDER BY first_day, stop) AS nr
    FROM orders WHERE first_day IS NOT NULL
), marked AS (
    SELECT *, max(last_day) OVER (PARTITION BY CPR, ATC_CODE ORDER BY nr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far
    FROM spans
), numbered AS (
    SELECT *, sum(CASE WHEN so_far IS NULL OR first_day - so_far > 30 THEN 1 ELSE 0 END)
        OVER (PARTITION BY CPR, ATC_CODE ORDER BY nr)::INT AS period
    FROM marked
), days AS (
    SELECT CPR, ATC_CODE, period, count(DISTINCT day)::INT AS covered
    FROM (SELECT CPR, ATC_CODE, period, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day FROM numbered)
    GROUP BY ALL
)
SELECT CPR, ATC_CODE, period, min(first_day) AS first_day, max(last_day) AS last_day, count(*) AS orders, any_value(covered) AS covered
FROM numbered JOIN days USING (CPR, ATC_CODE, period)
GROUP BY CPR, ATC_CODE, period
