SELECT file_name, line_no, file_seq, compound_id, smiles, patent_num, pub_date, field_code, freq FROM clean_lines
