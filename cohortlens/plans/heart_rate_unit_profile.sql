-- Heart-rate rows per unit, and the range of numeric values.
SELECT COMP_UNIT, count(*) AS rows, count(DISTINCT ECG_ID) AS ecgs,
       count(*) FILTER (WHERE regexp_matches(ECG_TEXT, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')) AS numeric,
       min(CASE WHEN regexp_matches(ECG_TEXT, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
                THEN CAST(trim(ECG_TEXT) AS DOUBLE) END) AS min_value,
       max(CASE WHEN regexp_matches(ECG_TEXT, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
                THEN CAST(trim(ECG_TEXT) AS DOUBLE) END) AS max_value
FROM ecg WHERE ECG_NPU = 21094 GROUP BY COMP_UNIT
