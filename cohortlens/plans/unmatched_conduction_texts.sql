-- Interpretation lines mentioning a block in any case but setting no flag.
SELECT ECG_TEXT, count(*) AS rows, count(DISTINCT ECG_ID) AS ecgs
FROM ecg
WHERE ECG_NPU = 21106 AND ECG_TEXT IS NOT NULL
  AND (contains(lower(ECG_TEXT), 'grenblok') OR contains(lower(ECG_TEXT), 'fascikul')
       OR contains(lower(ECG_TEXT), 'fasikul'))
  AND NOT (contains(ECG_TEXT, 'Venstresidigt grenblok') OR contains(ECG_TEXT, 'venstresidigt grenblok')
           OR contains(ECG_TEXT, 'enstre grenblok') OR contains(ECG_TEXT, 'jresidigt grenblok')
           OR contains(ECG_TEXT, 'jre grenblok') OR contains(ECG_TEXT, 'asikul')
           OR contains(ECG_TEXT, 'ascikul'))
GROUP BY ECG_TEXT
