SELECT file_name, compound_id, patent_num, field_code, freq FROM file_mentions
