SELECT
    CAST(date_trunc('month', pub_date) AS DATE) AS month_start,
    CAST(sum(lines) AS BIGINT) AS lines,
    count(*) AS publications,
    count(*) FILTER (lag_days > 120) AS late_publications,
    CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (
    SELECT pub_date, count(*) AS lines, CAST(min(landed_at) AS DATE) - CAST(pub_date AS DATE) AS lag_days
    FROM clean_lines
    GROUP BY patent_num, pub_date
)
GROUP BY ALL
