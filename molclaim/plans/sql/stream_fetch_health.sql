SELECT
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS fetches,
    count(*) FILTER (http_status = 200 AND html IS NOT NULL) AS good,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL) AS unanswered,
    (fetches - good) / fetches AS failure_rate
FROM (SELECT DISTINCT * FROM page_fetches)
GROUP BY hour_start
