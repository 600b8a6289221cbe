-- uses: timed_signals
WITH RECURSIVE uses AS (
    SELECT DISTINCT imsi, imei FROM timed_signals WHERE imsi <> '' AND imei <> ''
), reach(imsi, other) AS (
    SELECT imsi, imsi FROM uses
    UNION
    SELECT b.imsi, reach.other FROM reach JOIN uses a USING (imsi) JOIN uses b USING (imei) WHERE reach.other < b.imsi
), members AS (
    SELECT imsi, min(other) AS group_imsi FROM reach GROUP BY imsi
)
SELECT imsi, group_imsi, group_subscribers, group_handsets
FROM members
JOIN (
    SELECT group_imsi, count(DISTINCT imsi) AS group_subscribers, count(DISTINCT imei) AS group_handsets
    FROM members JOIN uses USING (imsi)
    GROUP BY group_imsi
) USING (group_imsi)
