-- Identifiers linked to two or more partner identifiers across the extracts.
WITH pairs AS (
  SELECT DISTINCT PID, CPR, 'admissions' AS src FROM admissions WHERE PID IS NOT NULL AND CPR IS NOT NULL
  UNION SELECT DISTINCT PID, CPR, 'population' FROM population WHERE PID IS NOT NULL AND CPR IS NOT NULL
  UNION SELECT DISTINCT PID, CPR, 'ecg' FROM ecg WHERE PID IS NOT NULL AND CPR IS NOT NULL
  UNION SELECT DISTINCT PID, CPR, 'devices' FROM devices WHERE PID IS NOT NULL AND CPR IS NOT NULL
  UNION SELECT DISTINCT PID, CPR, 'medication' FROM medication WHERE PID IS NOT NULL AND CPR IS NOT NULL
)
SELECT 'PID' AS id_kind, PID AS id, count(DISTINCT CPR) AS partners, count(DISTINCT src) AS sources
FROM pairs GROUP BY PID HAVING count(DISTINCT CPR) >= 2
UNION ALL
SELECT 'CPR', CPR, count(DISTINCT PID), count(DISTINCT src)
FROM pairs GROUP BY CPR HAVING count(DISTINCT PID) >= 2
