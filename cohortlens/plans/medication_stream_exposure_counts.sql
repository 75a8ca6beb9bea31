-- Order counts and first/last order time per CPR and exposure class.
SELECT CPR, cls AS class, count(*) AS orders, min(ORD_DATE) AS first_order, max(ORD_DATE) AS last_order
FROM (
  SELECT CPR, ORD_DATE,
         CASE WHEN starts_with(ATC_CODE, 'C07') THEN 'BB'
              WHEN starts_with(ATC_CODE, 'C01AA05') THEN 'Digoxin'
              WHEN starts_with(ATC_CODE, 'C01BD01') THEN 'Amiodarone' END AS cls
  FROM medication
) WHERE cls IS NOT NULL
GROUP BY CPR, cls
