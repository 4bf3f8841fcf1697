SELECT if(coalesce(name, '') IN ('', '-'), '(none)', name) AS product, nullif(digits, '') AS major,
       count(*) AS requests, count(*) / sum(count(*)) OVER () AS share, count(DISTINCT client) AS client_count
FROM (SELECT client, regexp_extract(http_user_agent, '^[^/ ]*') AS name,
             regexp_extract(http_user_agent[length(name) + 1:], '^/(\d+)', 1) AS digits
      FROM records WHERE request <> '')
GROUP BY 1, 2
