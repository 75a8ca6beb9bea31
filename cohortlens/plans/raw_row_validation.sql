-- Failures per validation rule and extract.
SELECT 'admissions' AS "table", r.rule, r.failures FROM (
  SELECT unnest([
    {'rule': 'null_pid', 'failures': count(*) FILTER (WHERE PID IS NULL)},
    {'rule': 'null_cpr', 'failures': count(*) FILTER (WHERE CPR IS NULL)},
    {'rule': 'null_out', 'failures': count(*) FILTER (WHERE ADM_OUT IS NULL)},
    {'rule': 'reversed', 'failures': count(*) FILTER (WHERE ADM_OUT < ADM_IN)}
  ], recursive := true) FROM admissions) r
UNION ALL
SELECT 'population', r.rule, r.failures FROM (
  SELECT unnest([
    {'rule': 'null_time', 'failures': count(*) FILTER (WHERE PROC_YMD IS NULL)},
    {'rule': 'null_code', 'failures': count(*) FILTER (WHERE AVR_SKS IS NULL)},
    {'rule': 'unknown_sex', 'failures': count(*) FILTER (WHERE SEX IS NULL OR SEX NOT IN ('Mand', 'Kvinde'))}
  ], recursive := true) FROM population) r
UNION ALL
SELECT 'ecg', r.rule, r.failures FROM (
  SELECT unnest([
    {'rule': 'null_id', 'failures': count(*) FILTER (WHERE ECG_ID IS NULL)},
    {'rule': 'bad_number', 'failures': count(*) FILTER (
        WHERE ECG_NPU BETWEEN 21094 AND 21105 AND ECG_TEXT IS NOT NULL
          AND NOT regexp_matches(ECG_TEXT, '^[+-]?[0-9]+$'))}
  ], recursive := true) FROM ecg) r
UNION ALL
SELECT 'devices', r.rule, r.failures FROM (
  SELECT unnest([
    {'rule': 'null_date', 'failures': count(*) FILTER (WHERE DEV_DATE IS NULL)},
    {'rule': 'untrimmed_code', 'failures': count(*) FILTER (WHERE SKS <> trim(SKS))}
  ], recursive := true) FROM devices) r
UNION ALL
SELECT 'medication', r.rule, r.failures FROM (
  SELECT unnest([
    {'rule': 'null_pid', 'failures': count(*) FILTER (WHERE PID IS NULL)},
    {'rule': 'null_atc', 'failures': count(*) FILTER (WHERE ATC_CODE IS NULL)}
  ], recursive := true) FROM medication) r
