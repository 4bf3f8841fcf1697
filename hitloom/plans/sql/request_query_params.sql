SELECT path, param, sum(uses)::BIGINT AS requests, sum(if(value = '', uses, 0))::BIGINT AS empty_values,
       count(*) AS distinct_values, first(value ORDER BY uses DESC, value) AS top_value
FROM (SELECT path, param, value, count(*) AS uses FROM records JOIN request_parameters USING (request) GROUP BY ALL)
WHERE param <> '' GROUP BY ALL
