-- The count can only reach a day's peak at an event or at midnight, so it is taken at each of those.
WITH moments AS (
    SELECT app, ms AS moment FROM visitor_events
    UNION
    SELECT app, epoch_ms((day + 1)::TIMESTAMP) - 28800000 FROM visitor_events
), nearby AS (
    SELECT app, uid, ms, ms // 300000 + unnest([0, 1]) AS block FROM visitor_events
)
SELECT app, epoch_ms(moment + 28800000)::DATE AS day, max(online) AS peak_visitors,
       first(moment ORDER BY online DESC, moment) AS peak_ms
FROM (SELECT app, moment, count(DISTINCT uid) AS online FROM moments JOIN nearby USING (app)
      WHERE block = moment // 300000 AND moment >= ms AND moment < ms + 300000 GROUP BY ALL)
GROUP BY ALL
