-- Final output of streamed paced-line detection: every qualifying row once.
SELECT PID, ECG_ID, ECG_YMDHMS, 1 AS PM
FROM ecg
WHERE ECG_NPU = 21106
  AND (contains(ECG_TEXT, 'pacet rytme') OR contains(ECG_TEXT, 'acemaker'))
  AND NOT contains(ECG_TEXT, 'nodal pacemaker')
