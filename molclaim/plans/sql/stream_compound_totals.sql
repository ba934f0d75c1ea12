SELECT
    compound_id,
    count(*) AS mentions,
    count(DISTINCT patent_num) AS patents,
    count(*) FILTER (field_code = 2) AS claiming_patents,
    CAST(sum(freq) AS BIGINT) AS total_freq
FROM (SELECT compound_id, patent_num, field_code, arg_max(freq, file_seq) AS freq FROM file_mentions GROUP BY ALL)
GROUP BY compound_id
