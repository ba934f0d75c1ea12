SELECT file_name, line_no, reason, CASE reason
    WHEN 'bad_id' THEN compound_ref WHEN 'bad_patent' THEN patent_ref WHEN 'no_smiles' THEN smiles
    WHEN 'bad_date' THEN pub_date WHEN 'bad_field' THEN field_type ELSE field_freq
END AS bad_value
FROM checked_lines
WHERE reason IN ('bad_id', 'bad_patent') OR reason IS NOT NULL AND starts_with(patent_num, 'US')
