-- Rows, distinct CPR and distinct ECG_ID of the canonical tables.
SELECT 'admissions' AS source, count(*) AS rows,
       count(DISTINCT CPR) + max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END) AS patients,
       CAST(NULL AS BIGINT) AS ecgs
FROM (SELECT DISTINCT * FROM admissions)
UNION ALL SELECT 'population', count(*), count(DISTINCT CPR) + max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END), NULL FROM population
UNION ALL SELECT 'ecg', count(*), count(DISTINCT CPR) + max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END),
                 count(DISTINCT ECG_ID) + max(CASE WHEN ECG_ID IS NULL THEN 1 ELSE 0 END) FROM ecg
UNION ALL SELECT 'devices', count(*), count(DISTINCT CPR) + max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END), NULL FROM devices
UNION ALL SELECT 'medication', count(*), count(DISTINCT CPR) + max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END), NULL FROM medication
