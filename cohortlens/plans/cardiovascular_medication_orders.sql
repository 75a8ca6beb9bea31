-- Orders in the study's drug families minus the excluded sub-families.
SELECT PID, CPR, ORD_DATE, ATC_CODE, DRUG_GEN,
  CASE WHEN starts_with(ATC_CODE, 'A10') THEN 'A10' WHEN starts_with(ATC_CODE, 'B01A') THEN 'B01A'
       WHEN starts_with(ATC_CODE, 'C01AA05') THEN 'C01AA05' WHEN starts_with(ATC_CODE, 'C01BD01') THEN 'C01BD01'
       WHEN starts_with(ATC_CODE, 'C03') THEN 'C03' WHEN starts_with(ATC_CODE, 'C07') THEN 'C07'
       WHEN starts_with(ATC_CODE, 'C08') THEN 'C08' WHEN starts_with(ATC_CODE, 'C09') THEN 'C09'
       WHEN starts_with(ATC_CODE, 'C10') THEN 'C10' END AS family
FROM medication
WHERE ATC_CODE IS NOT NULL
  AND (starts_with(ATC_CODE, 'A10') OR starts_with(ATC_CODE, 'B01A') OR starts_with(ATC_CODE, 'C01AA05')
       OR starts_with(ATC_CODE, 'C01BD01') OR starts_with(ATC_CODE, 'C03') OR starts_with(ATC_CODE, 'C07')
       OR starts_with(ATC_CODE, 'C08') OR starts_with(ATC_CODE, 'C09') OR starts_with(ATC_CODE, 'C10'))
  AND NOT (starts_with(ATC_CODE, 'A10AB05') OR starts_with(ATC_CODE, 'B01AX')
           OR starts_with(ATC_CODE, 'B01AB') OR starts_with(ATC_CODE, 'B01AC07')
           OR starts_with(ATC_CODE, 'B01AC16') OR starts_with(ATC_CODE, 'B01AC30')
           OR starts_with(ATC_CODE, 'B01AD'))
