SELECT
    left(patent_num, 2) AS office,
    CAST(year(pub_date) AS INTEGER) AS pub_year,
    count(DISTINCT patent_num) AS patents,
    count(DISTINCT compound_id) AS compounds,
    count(DISTINCT compound_id) FILTER (field_code = 2) AS claimed,
    count(DISTINCT compound_id) FILTER (field_code = 2 AND at_home IS NULL) AS claimed_not_us
FROM typed_lines
LEFT JOIN (SELECT DISTINCT compound_id, 1 AS at_home FROM clean_lines WHERE field_code = 2) USING (compound_id)
GROUP BY ALL
