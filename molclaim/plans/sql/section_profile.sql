SELECT
    compound_id,
    count(DISTINCT patent_id) AS patents,
    CAST(sum(freq) AS BIGINT) AS total_freq,
    count(*) FILTER (field_code = 1) AS in_description,
    count(*) FILTER (field_code = 2) AS in_claims,
    count(*) FILTER (field_code = 3) AS in_abstract,
    count(*) FILTER (field_code = 4) AS in_title,
    count(*) FILTER (field_code = 5) AS in_image,
    count(*) FILTER (field_code = 6) AS in_attachment,
    count(*) FILTER (field_code = 2 AND sections = 1) AS claims_only,
    in_claims / patents AS claim_rate
FROM (SELECT *, count(*) OVER (PARTITION BY compound_id, patent_id) AS sections FROM stored_mentions)
GROUP BY compound_id
