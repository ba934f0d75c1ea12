WITH sized AS (SELECT *, count(*) OVER (PARTITION BY patent_id) AS size FROM claims)
SELECT a.patent_id AS patent_a, b.patent_id AS patent_b, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized AS a JOIN sized AS b ON a.compound_id = b.compound_id AND a.patent_id < b.patent_id
GROUP BY a.patent_id, b.patent_id, a.size, b.size
HAVING count(*) >= 3 AND 10 * count(*) >= 7 * (a.size + b.size - count(*))
