SELECT
    file_name, shard_no,
    regexp_replace(file_name, '\.txt\.gz$', '') || '_' || shard_no || '.txt.gz' AS shard_name,
    count(*) AS lines,
    CAST(sum(length(line)) AS BIGINT) AS characters,
    arg_min(line, line_pos) AS first_line,
    arg_max(line, line_pos) AS last_line
FROM (
    SELECT *, array_to_string(fields, chr(9)) AS line,
        CAST((line_pos - 1) // least(25000000, (max(line_pos) OVER () + 3) // 4) + 1 AS INTEGER) AS shard_no
    FROM written_lines
)
GROUP BY file_name, shard_no
