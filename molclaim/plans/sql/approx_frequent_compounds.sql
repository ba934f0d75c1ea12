SELECT compound_id, count(*) AS lines, (SELECT count(*) FROM clean_lines) AS total_lines
FROM clean_lines
GROUP BY compound_id
HAVING 200 * count(*) >= (SELECT count(*) FROM clean_lines)
