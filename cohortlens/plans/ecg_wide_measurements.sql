-- Every ECG widened: one text column per listed component code; 'TX' when
-- the component is absent, null when present with only null texts.
SELECT PID, ECG_ID,
       CASE WHEN max(CASE WHEN ECG_NPU = 16985 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 16985 THEN ECG_TEXT END) ELSE 'TX' END AS x16985,
       CASE WHEN max(CASE WHEN ECG_NPU = 21094 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21094 THEN ECG_TEXT END) ELSE 'TX' END AS x21094,
       CASE WHEN max(CASE WHEN ECG_NPU = 21095 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21095 THEN ECG_TEXT END) ELSE 'TX' END AS x21095,
       CASE WHEN max(CASE WHEN ECG_NPU = 21096 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21096 THEN ECG_TEXT END) ELSE 'TX' END AS x21096,
       CASE WHEN max(CASE WHEN ECG_NPU = 21097 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21097 THEN ECG_TEXT END) ELSE 'TX' END AS x21097,
       CASE WHEN max(CASE WHEN ECG_NPU = 21098 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21098 THEN ECG_TEXT END) ELSE 'TX' END AS x21098,
       CASE WHEN max(CASE WHEN ECG_NPU = 21099 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21099 THEN ECG_TEXT END) ELSE 'TX' END AS x21099,
       CASE WHEN max(CASE WHEN ECG_NPU = 21100 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21100 THEN ECG_TEXT END) ELSE 'TX' END AS x21100,
       CASE WHEN max(CASE WHEN ECG_NPU = 21101 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21101 THEN ECG_TEXT END) ELSE 'TX' END AS x21101,
       CASE WHEN max(CASE WHEN ECG_NPU = 21102 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21102 THEN ECG_TEXT END) ELSE 'TX' END AS x21102,
       CASE WHEN max(CASE WHEN ECG_NPU = 21103 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21103 THEN ECG_TEXT END) ELSE 'TX' END AS x21103,
       CASE WHEN max(CASE WHEN ECG_NPU = 21104 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21104 THEN ECG_TEXT END) ELSE 'TX' END AS x21104,
       CASE WHEN max(CASE WHEN ECG_NPU = 21105 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21105 THEN ECG_TEXT END) ELSE 'TX' END AS x21105,
       CASE WHEN max(CASE WHEN ECG_NPU = 21106 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21106 THEN ECG_TEXT END) ELSE 'TX' END AS x21106,
       CASE WHEN max(CASE WHEN ECG_NPU = 21107 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21107 THEN ECG_TEXT END) ELSE 'TX' END AS x21107,
       CASE WHEN max(CASE WHEN ECG_NPU = 21108 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21108 THEN ECG_TEXT END) ELSE 'TX' END AS x21108,
       CASE WHEN max(CASE WHEN ECG_NPU = 21343 THEN 1 END) = 1 THEN max(CASE WHEN ECG_NPU = 21343 THEN ECG_TEXT END) ELSE 'TX' END AS x21343
FROM ecg GROUP BY PID, ECG_ID
