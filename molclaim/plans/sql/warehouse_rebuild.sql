SELECT
    field_code, details,
    count(freq) AS mentions,
    count(DISTINCT compound_id) AS compounds,
    count(DISTINCT patent_id) AS patents,
    CAST(coalesce(sum(freq), 0) AS BIGINT) AS total_freq,
    min(pub_date) AS first_pub,
    max(pub_date) AS last_pub
FROM patent_fields
LEFT JOIN (
    SELECT * FROM stored_mentions JOIN stored_patents USING (patent_id) JOIN stored_compounds USING (compound_id)
) USING (field_code)
GROUP BY ALL
