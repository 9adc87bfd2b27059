-- uses: neonatal_fact_upsert
SELECT * EXCLUDE (created_at, batch_id) FROM neonatal_fact_upsert
