-- Views that the statements in this folder share. The dialect is DuckDB's.
WITH feed_files AS (
    SELECT file_name, CAST(row_number() OVER (
        ORDER BY array_to_string([
            CASE WHEN regexp_full_match(run, '[0-9]{1,19}') THEN lpad(run, 20, '0') ELSE run END
            FOR run IN regexp_extract_all(file_name, '[0-9]+|[^0-9]+')
        ], ''), file_name
    ) AS INTEGER) AS file_seq
    FROM (SELECT DISTINCT file_name FROM mention_feed)
),
written_lines AS (
    SELECT
        file_name,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_pos,
        [
            regexp_replace(coalesce(field, ''), '[\t\r\n]', ' ', 'g')
            FOR field IN [compound_ref, smiles, inchi_key, corpus_freq, patent_ref, pub_date, field_type, field_freq]
        ] AS fields
    FROM mention_feed
),
checked_lines AS (
    SELECT *, replace(patent_ref, '-', '') AS patent_num, CASE
        WHEN regexp_full_match(compound_ref, 'SCHEMBL[0-9]{1,18}') IS NOT TRUE THEN 'bad_id'
        WHEN regexp_full_match(patent_num, '[^\pZ\t-\r\x85]{1,32}') IS NOT TRUE THEN 'bad_patent'
        WHEN regexp_matches(smiles, '[^\pZ\t-\r\x85]') IS NOT TRUE THEN 'no_smiles'
        WHEN (regexp_full_match(pub_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND TRY_CAST(pub_date AS DATE) >= DATE '0001-01-01') IS NOT TRUE THEN 'bad_date'
        WHEN regexp_full_match(field_type, '[1-6]') IS NOT TRUE THEN 'bad_field'
        WHEN regexp_full_match(field_freq, '[0-9]{1,9}') IS NOT TRUE THEN 'bad_freq'
    END AS reason
    FROM mention_feed
),
typed_lines AS (
    SELECT
        file_name, line_no, file_seq, landed_at,
        TRY_CAST(substr(compound_ref, 8) AS BIGINT) AS compound_id,
        smiles, patent_num,
        TRY_CAST(pub_date AS TIMESTAMP) AS pub_date,
        TRY_CAST(field_type AS BIGINT) AS field_code,
        TRY_CAST(field_freq AS INTEGER) AS freq
    FROM checked_lines JOIN feed_files USING (file_name)
    WHERE reason IS NULL
),
clean_lines AS (SELECT * FROM typed_lines WHERE starts_with(patent_num, 'US')),
file_mentions AS (
    SELECT file_name, file_seq, compound_id, patent_num, field_code, arg_min(freq, line_no) AS freq
    FROM clean_lines
    GROUP BY ALL
),
claims AS (SELECT compound_id, patent_id FROM stored_mentions WHERE field_code = 2)
