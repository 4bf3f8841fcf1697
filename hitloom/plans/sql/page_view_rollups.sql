SELECT grain, scope, date_trunc(grain, epoch_ms(minute_ms + 28800000))::TIMESTAMP AS period_start, app, url,
       sum(in_minute)::BIGINT AS views, max(in_minute) AS peak_minute_views
FROM (
    SELECT scope, minute_ms, if(scope = 'all', NULL, app) AS app, if(scope = 'page', url, NULL) AS url,
           count(*) AS in_minute
    FROM timed_events, (VALUES ('page'), ('app'), ('all')) AS scopes (scope) WHERE evt = 'pv' GROUP BY 1, 2, 3, 4
), (VALUES ('hour'), ('day')) AS grains (grain)
GROUP BY ALL
