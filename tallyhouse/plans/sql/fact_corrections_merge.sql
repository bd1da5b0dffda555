WITH valid AS (
    SELECT DISTINCT * FROM pending_facts
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND age IS NOT NULL
        AND citizen IS NOT NULL AND married IS NOT NULL AND disability IS NOT NULL
        AND (employment_id IS NULL OR employment_id IN (SELECT id FROM prior_dim_employment))
        AND (race_id IS NULL OR race_id IN (SELECT id FROM prior_dim_race))
        AND (gender_id IS NULL OR gender_id IN (SELECT id FROM prior_dim_gender))
        AND (lang_id IS NULL OR lang_id IN (SELECT id FROM prior_dim_lang))
        AND (education_id IS NULL OR education_id IN (SELECT id FROM prior_dim_education))
        AND (birth_qrtr_id IS NULL OR birth_qrtr_id IN (SELECT id FROM prior_dim_birth_qrtr))
),
latest AS (SELECT * FROM valid QUALIFY created_at = max(created_at) OVER (PARTITION BY id)),
winners AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY id) = 1),
changes AS (
    SELECT winners.*, if(prior_fact.id IS NULL, 'inserted', 'updated') AS outcome
    FROM winners LEFT JOIN prior_fact ON winners.id = prior_fact.id
    WHERE prior_fact.id IS NULL OR winners.created_at > prior_fact.created_at
)
SELECT * FROM changes
UNION ALL
SELECT *, 'kept' FROM prior_fact ANTI JOIN changes USING (id)
