-- The canonical admissions table: the distinct rows of the extract.
SELECT DISTINCT PID, CPR, ADM_IN, ADM_OUT, ADM_HOSP, ADM_WARD FROM admissions
