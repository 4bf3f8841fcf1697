SELECT day, host, count(*) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM (
    SELECT day, regexp_extract(http_referer, '^[Hh][Tt][Tt][Pp][Ss]?://([^/?#:]*)', 1) AS authority,
           CASE WHEN coalesce(http_referer, '') IN ('', '-') THEN '(direct)' WHEN authority = '' THEN '(other)'
                ELSE translate(authority, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS host
    FROM timed_records WHERE request <> ''
)
GROUP BY day, host
