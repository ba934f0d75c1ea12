SELECT
    patent_id,
    CAST(row_number() OVER (PARTITION BY patent_id ORDER BY round(score, 9) DESC, compound_id) AS INTEGER) AS rank_no,
    compound_id, total_freq, patents, score
FROM (
    SELECT *, total_freq * ln((SELECT count(DISTINCT patent_id) FROM stored_mentions) / patents) AS score
    FROM claims
    JOIN (SELECT patent_id, compound_id, CAST(sum(freq) AS BIGINT) AS total_freq FROM stored_mentions GROUP BY ALL)
        USING (patent_id, compound_id)
    JOIN (SELECT compound_id, count(DISTINCT patent_id) AS patents FROM stored_mentions GROUP BY ALL) USING (compound_id)
)
QUALIFY rank_no <= 3
