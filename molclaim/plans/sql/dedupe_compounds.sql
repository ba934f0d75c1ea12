SELECT file_name, compound_id, arg_min(smiles, line_no) AS smiles FROM clean_lines GROUP BY ALL
