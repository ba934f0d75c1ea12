SELECT
    compound_id, patent_num, field_code,
    CAST(row_number() OVER by_file AS INTEGER) AS version_no,
    freq, file_name AS from_file,
    lead(file_name) OVER by_file AS until_file
FROM (
    SELECT * FROM file_mentions
    QUALIFY freq IS DISTINCT FROM lag(freq) OVER (PARTITION BY compound_id, patent_num, field_code ORDER BY file_seq)
)
WINDOW by_file AS (PARTITION BY compound_id, patent_num, field_code ORDER BY file_seq)
