-- All but the run's id and duration.
-- uses: accepted_reports, winning_reports
SELECT
    'full_load' AS job_name,
    if(processed > accepted, 'partial', 'success') AS run_status,
    processed AS records_processed,
    winners - known AS records_inserted,
    known AS records_updated,
    accepted - winners AS records_superseded,
    processed - accepted AS records_failed
FROM (
    SELECT
        (SELECT count(*) FROM raw_reports) AS processed,
        (SELECT count(*) FROM accepted_reports) AS accepted,
        count(*) AS winners,
        count(fait_id) AS known
    FROM winning_reports
    LEFT JOIN (SELECT * FROM neonatal_facts JOIN geo_dimension USING (geo_key) WHERE is_current)
        USING (formation_sanitaire, date_key)
)
