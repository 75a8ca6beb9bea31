-- Orders and patients per four-character ATC prefix and calendar year.
SELECT substr(ATC_CODE, 1, 4) AS atc3, CAST(year(ORD_DATE) AS INTEGER) AS year,
       count(*) AS orders, count(DISTINCT CPR) AS patients
FROM medication GROUP BY 1, 2
