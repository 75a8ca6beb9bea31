-- ECGs, patients and interpreted ECGs per calendar month.
SELECT CAST(date_trunc('month', ECG_YMDHMS) AS DATE) AS month,
       count(DISTINCT ECG_ID) AS ecgs, count(DISTINCT CPR) AS patients,
       count(DISTINCT CASE WHEN ECG_NPU = 21106 AND ECG_TEXT IS NOT NULL THEN ECG_ID END) AS interpreted
FROM ecg WHERE ECG_ID IS NOT NULL AND ECG_YMDHMS IS NOT NULL
GROUP BY 1
