-- Distinct ECG component code, name and unit triples, numbered in order.
SELECT ECG_NPU, COMP_NAME, COMP_UNIT,
       CAST(row_number() OVER (ORDER BY ECG_NPU ASC NULLS LAST, COMP_NAME ASC NULLS LAST,
                                        COMP_UNIT ASC NULLS LAST) AS INTEGER) AS ord
FROM (SELECT DISTINCT ECG_NPU, COMP_NAME, COMP_UNIT FROM ecg)
