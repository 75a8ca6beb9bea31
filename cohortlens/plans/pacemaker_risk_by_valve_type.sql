WITH first AS (
    SELECT CPR, AVR_SKS, ((PROC_YMD AT TIME ZONE 'CET') AT TIME ZONE 'UTC')::DATE AS ymd
    FROM population WHERE CPR IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CPR ORDER BY PROC_YMD NULLS LAST, AVR_SKS NULLS LAST) = 1
), subjects AS (
    SELECT CASE WHEN contains(AVR_SKS, 'KFMD14') THEN 'TAVI' ELSE 'surgical' END AS valve, ymd, device, death,
        (SELECT max(PROC_YMD)::DATE FROM population) AS ends
    FROM first
    LEFT JOIN (SELECT CPR, min(DEV_DATE) AS device FROM devices
               WHERE SKS NOT LIKE 'BFCA5%' AND SKS NOT LIKE 'BFCA9%' GROUP BY CPR) USING (CPR)
    LEFT JOIN (SELECT CPR, min(DOD) AS death FROM population GROUP BY CPR) USING (CPR)
    WHERE ymd IS NOT NULL AND AVR_SKS IS NOT NULL
      AND (device IS NULL OR device >= ymd) AND (death IS NULL OR death >= ymd)
), timed AS (
    SELECT valve, CASE WHEN device <= ends AND (death IS NULL OR device <= death) THEN 'device'
                       WHEN death <= ends THEN 'death' ELSE 'none' END AS event,
        CASE event WHEN 'device' THEN device WHEN 'death' THEN death ELSE ends END - ymd AS day
    FROM subjects
), days AS (
    SELECT d.valve, d.day::INT AS day, (SELECT count(*) FROM timed t WHERE t.valve = d.valve AND t.day >= d.day) AS at_risk,
        count(*) FILTER (event = 'device') AS devices, count(*) FILTER (event = 'death') AS deaths
    FROM timed d WHERE event <> 'none' GROUP BY d.valve, d.day
), free AS (
    SELECT *, coalesce(product(1 - (devices + deaths) / at_risk) OVER (
        PARTITION BY valve ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS before
    FROM days
)
SELECT valve, day, at_risk, devices, deaths, sum(devices / at_risk * before) OVER (PARTITION BY valve ORDER BY day) AS risk
FROM free
