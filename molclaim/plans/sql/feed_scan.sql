SELECT
    file_name, line_pos, file_seq,
    nullif(fields[1], '') AS compound_ref, nullif(fields[2], '') AS smiles,
    nullif(fields[3], '') AS inchi_key, nullif(fields[4], '') AS corpus_freq,
    nullif(fields[5], '') AS patent_ref, nullif(fields[6], '') AS pub_date,
    nullif(fields[7], '') AS field_type, nullif(fields[8], '') AS field_freq
FROM written_lines JOIN feed_files USING (file_name)
