-- uses: located_deaths
WITH quarters AS (
    SELECT region, annee, trimestre, code_cause, sum(nombre_deces)::BIGINT AS deces
    FROM located_deaths JOIN death_causes USING (cause_key)
    WHERE code_cause <> 'TOTAL'
    GROUP BY ALL
)
SELECT
    this.region, this.annee, this.trimestre,
    (row_number() OVER (
        PARTITION BY this.region, this.annee, this.trimestre
        ORDER BY this.deces DESC, this.code_cause
    ))::INT AS cause_rank,
    this.code_cause, this.deces, past.deces AS previous_deces
FROM quarters AS this
LEFT JOIN quarters AS past
    ON past.region = this.region AND past.code_cause = this.code_cause
    AND 4 * past.annee + past.trimestre + 1 = 4 * this.annee + this.trimestre
WHERE this.deces > 0
QUALIFY cause_rank <= 3
