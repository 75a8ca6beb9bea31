-- Conduction-block flags per ECG from case-sensitive phrases of the
-- interpretation lines; ECGs without any flag are left out.
WITH lines AS (
  SELECT PID, ECG_ID,
    CAST(contains(ECG_TEXT, 'Venstresidigt grenblok') OR contains(ECG_TEXT, 'venstresidigt grenblok')
         OR contains(ECG_TEXT, 'enstre grenblok') AS INTEGER) AS LBBB,
    CAST(contains(ECG_TEXT, 'jresidigt grenblok') OR contains(ECG_TEXT, 'jre grenblok') AS INTEGER) AS RBBB,
    CAST((contains(ECG_TEXT, 'asikul') OR contains(ECG_TEXT, 'ascikul'))
         AND contains(ECG_TEXT, 'nteriort') AS INTEGER) AS LAFB,
    CAST((contains(ECG_TEXT, 'asikul') OR contains(ECG_TEXT, 'ascikul'))
         AND NOT contains(ECG_TEXT, 'nteriort') AS INTEGER) AS LPFB
  FROM ecg WHERE ECG_NPU = 21106 AND ECG_TEXT IS NOT NULL
)
SELECT PID, ECG_ID, max(LBBB) AS LBBB, max(RBBB) AS RBBB, max(LAFB) AS LAFB, max(LPFB) AS LPFB
FROM lines GROUP BY PID, ECG_ID
HAVING max(LBBB) + max(RBBB) + max(LAFB) + max(LPFB) > 0
