SELECT day, (row_number() OVER (PARTITION BY day ORDER BY requests DESC, route, method))::INT AS position,
       method, route, requests, server_errors
FROM (
    SELECT day, split_part(request, ' ', 1) AS method,
           array_to_string([if(s SIMILAR TO '\d+', ':id', s) FOR s IN string_split(path, '/')], '/') AS route,
           count(*) AS requests, count(*) FILTER (status SIMILAR TO '5\d\d') AS server_errors
    FROM timed_records WHERE path IS NOT NULL GROUP BY 1, 2, 3
)
QUALIFY position <= 20
