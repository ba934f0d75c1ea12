WITH counts AS (
    SELECT CAST(year(pub_date) AS INTEGER) AS pub_year, compound_id, count(*) AS patents
    FROM claims JOIN stored_patents USING (patent_id)
    GROUP BY ALL
)
SELECT
    this.pub_year,
    CAST(row_number() OVER (PARTITION BY this.pub_year ORDER BY this.patents DESC, this.compound_id) AS INTEGER) AS rank_no,
    this.compound_id, this.patents,
    coalesce(earlier.patents, 0) AS previous_patents
FROM counts AS this
LEFT JOIN counts AS earlier ON earlier.compound_id = this.compound_id AND earlier.pub_year = this.pub_year - 1
QUALIFY rank_no <= 20
