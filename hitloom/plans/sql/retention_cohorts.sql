SELECT app, cohort_day, (day - cohort_day)::INT AS days_later,
       first(count(DISTINCT uid)) OVER (PARTITION BY app, cohort_day ORDER BY day) AS cohort_size,
       count(DISTINCT uid) AS active, active / cohort_size AS retention
FROM (SELECT *, min(day) OVER (PARTITION BY app, uid) AS cohort_day FROM visitor_events
      WHERE abs(ms - arrival_ms) <= 86400000)
GROUP BY app, cohort_day, day
