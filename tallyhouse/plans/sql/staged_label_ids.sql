SELECT row_id,
    (SELECT id FROM prior_dim_employment WHERE employment_text = employment) AS employment_id,
    (SELECT id FROM prior_dim_race WHERE race_text = race) AS race_id,
    (SELECT id FROM prior_dim_gender WHERE gender_text = gender) AS gender_id,
    (SELECT id FROM prior_dim_lang WHERE lang_text = lang) AS lang_id,
    (SELECT id FROM prior_dim_education WHERE education_text = edu) AS education_id,
    (SELECT id FROM prior_dim_birth_qrtr WHERE birth_qrtr_text = birth_qrtr) AS birth_qrtr_id
FROM staged_rows
