WITH RECURSIVE sightings AS (
    SELECT DISTINCT uid, client FROM records JOIN beacons USING (request) WHERE uid <> ''
), links AS (
    SELECT DISTINCT a.uid, b.uid AS other FROM sightings a JOIN sightings b USING (client)
    WHERE client IN (SELECT client FROM sightings GROUP BY client HAVING count(*) <= 10)
), reached (uid, origin) AS (
    SELECT uid, uid FROM sightings
    UNION
    SELECT other, origin FROM reached JOIN links USING (uid) WHERE origin < other
)
SELECT uid, min(origin) AS group_uid, count(*) OVER (PARTITION BY min(origin)) AS group_size FROM reached GROUP BY uid
