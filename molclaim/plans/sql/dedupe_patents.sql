SELECT file_name, patent_num, arg_min(pub_date, line_no) AS pub_date FROM clean_lines GROUP BY ALL
