-- Distinct device code and label pairs, numbered by code then label.
SELECT SKS, DESCRIPTION,
       CAST(row_number() OVER (ORDER BY SKS ASC NULLS LAST, DESCRIPTION ASC NULLS LAST) AS INTEGER) AS ord
FROM (SELECT DISTINCT SKS, DESCRIPTION FROM devices)
