-- Listed components per ECG and usability (at least 12 of the 17 codes).
SELECT ECG_ID,
       CAST(count(DISTINCT CASE WHEN ECG_NPU IN (16985, 21094, 21095, 21096, 21097, 21098, 21099,
                                                 21100, 21101, 21102, 21103, 21104, 21105, 21106,
                                                 21107, 21108, 21343) THEN ECG_NPU END) AS INTEGER)
         AS components,
       count(DISTINCT CASE WHEN ECG_NPU IN (16985, 21094, 21095, 21096, 21097, 21098, 21099,
                                            21100, 21101, 21102, 21103, 21104, 21105, 21106,
                                            21107, 21108, 21343) THEN ECG_NPU END) >= 12 AS usable,
       count(*) AS rows
FROM ecg WHERE ECG_ID IS NOT NULL GROUP BY ECG_ID
