-- Exact repeated rows per extract (null equal to null).
SELECT 'admissions' AS "table", CAST(sum(k) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(k) - count(*) AS BIGINT) AS repeated, count(*) FILTER (WHERE k > 1) AS groups
FROM (SELECT count(*) AS k FROM admissions GROUP BY PID, CPR, ADM_IN, ADM_OUT, ADM_HOSP, ADM_WARD)
UNION ALL
SELECT 'population' AS "table", CAST(sum(k) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(k) - count(*) AS BIGINT) AS repeated, count(*) FILTER (WHERE k > 1) AS groups
FROM (SELECT count(*) AS k FROM population GROUP BY PID, CPR, REG, MUN_ID, MUN, ZIP, CITY, DOD, DOB, SEX, PROC_YMD, PROC_START, PROC_END, AVR_SKS, SKS_NAME, REF_SKS, REF_TEXT)
UNION ALL
SELECT 'ecg' AS "table", CAST(sum(k) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(k) - count(*) AS BIGINT) AS repeated, count(*) FILTER (WHERE k > 1) AS groups
FROM (SELECT count(*) AS k FROM ecg GROUP BY PID, CPR, ECG_ID, ECG_TYPE, TYPE_NAME, ECG_NPU, ECG_YMDHMS, COMP_NAME, ECG_TEXT, COMP_UNIT)
UNION ALL
SELECT 'devices' AS "table", CAST(sum(k) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(k) - count(*) AS BIGINT) AS repeated, count(*) FILTER (WHERE k > 1) AS groups
FROM (SELECT count(*) AS k FROM devices GROUP BY PID, CPR, DEV_DATE, SKS, DESCRIPTION)
UNION ALL
SELECT 'medication' AS "table", CAST(sum(k) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(k) - count(*) AS BIGINT) AS repeated, count(*) FILTER (WHERE k > 1) AS groups
FROM (SELECT count(*) AS k FROM medication GROUP BY PID, CPR, ORD_DATE, START, STOP, DRUG_ID, ATC_CODE, DRUG_NAME, DRUG_GEN, SALES_NAME, FORMULA, THERA_CLASS, PHARM_CLASS, PHARM_SUBCLASS, STRENGTH, STRENGTH_UNIT, DOSAGE, DOSAGE_UNIT, DOSAGE_TEXT, FREQ_TEXT, INDICATION)
