-- Patients whose procedure rows disagree on birth date, death date or sex.
WITH per AS (
  SELECT PID,
         count(DISTINCT (DOB, DOD, SEX)) AS combos,
         count(DISTINCT DOB) + max(CASE WHEN DOB IS NULL THEN 1 ELSE 0 END) AS dob_values,
         count(DISTINCT DOD) + max(CASE WHEN DOD IS NULL THEN 1 ELSE 0 END) AS dod_values,
         count(DISTINCT SEX) + max(CASE WHEN SEX IS NULL THEN 1 ELSE 0 END) AS sex_values
  FROM population GROUP BY PID
)
SELECT PID, combos, dob_values, dod_values, sex_values FROM per WHERE combos >= 2
