SELECT days.app, days.day, count(DISTINCT uid) FILTER (seen.day = days.day) AS daily_active,
       count(DISTINCT uid) AS weekly_active, daily_active / weekly_active AS stickiness
FROM (SELECT DISTINCT app, day FROM visitor_events) days
JOIN visitor_events seen ON seen.app = days.app AND seen.day BETWEEN days.day - 6 AND days.day
GROUP BY days.app, days.day
