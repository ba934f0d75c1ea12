WITH counted AS (SELECT *, count(*) OVER (PARTITION BY compound_id) AS total FROM claims)
SELECT
    a.compound_id AS compound_a, b.compound_id AS compound_b,
    count(*) AS patents, a.total AS patents_a, b.total AS patents_b,
    count(*) * (SELECT count(DISTINCT patent_id) FROM claims) / (a.total * b.total) AS lift
FROM counted AS a JOIN counted AS b ON a.patent_id = b.patent_id AND a.compound_id < b.compound_id
GROUP BY a.compound_id, b.compound_id, a.total, b.total
HAVING count(*) >= 5
