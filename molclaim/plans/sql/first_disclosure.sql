SELECT *, CAST(CAST(first_claim_pub AS DATE) - CAST(first_pub AS DATE) AS INTEGER) AS lag_days
FROM (
    SELECT
        compound_id,
        first(patent_num ORDER BY pub_date, patent_num) AS first_patent,
        min(pub_date) AS first_pub,
        first(patent_num ORDER BY pub_date, patent_num) FILTER (field_code = 2) AS first_claim_patent,
        min(pub_date) FILTER (field_code = 2) AS first_claim_pub,
        max(pub_date) FILTER (field_code = 2) AS last_claim_pub
    FROM stored_mentions JOIN stored_patents USING (patent_id)
    GROUP BY compound_id
)
