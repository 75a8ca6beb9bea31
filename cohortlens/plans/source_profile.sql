-- Distinct patients per extract, ECG counts and the procedure window.
SELECT 'patients_admissions' AS metric,
       count(DISTINCT CPR) + max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END) AS count,
       CAST(NULL AS TIMESTAMP) AS time
FROM (SELECT DISTINCT * FROM admissions)
UNION ALL SELECT 'patients_population', count(DISTINCT CPR) + max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END), NULL FROM population
UNION ALL SELECT 'patients_ecg', count(DISTINCT CPR) + max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END), NULL FROM ecg
UNION ALL SELECT 'patients_devices', count(DISTINCT CPR) + max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END), NULL FROM devices
UNION ALL SELECT 'patients_medication', count(DISTINCT CPR) + max(CASE WHEN CPR IS NULL THEN 1 ELSE 0 END), NULL FROM medication
UNION ALL SELECT 'ecgs', count(DISTINCT ECG_ID) + max(CASE WHEN ECG_ID IS NULL THEN 1 ELSE 0 END), NULL FROM ecg
UNION ALL SELECT 'ecgs_interpreted', count(DISTINCT ECG_ID) + max(CASE WHEN ECG_ID IS NULL THEN 1 ELSE 0 END), NULL
  FROM ecg WHERE ECG_NPU = 21106
UNION ALL SELECT 'ecgs_interpreted_text', count(DISTINCT ECG_ID) + max(CASE WHEN ECG_ID IS NULL THEN 1 ELSE 0 END), NULL
  FROM ecg WHERE ECG_NPU = 21106 AND ECG_TEXT IS NOT NULL
UNION ALL SELECT 'first_procedure', NULL, min(PROC_YMD) FROM population
UNION ALL SELECT 'last_procedure', NULL, max(PROC_YMD) FROM population
