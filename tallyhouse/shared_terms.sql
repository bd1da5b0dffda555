-- Terms that the plain SQL statements share. A statement only evaluates those that it uses.
WITH markers AS (
    -- Spellings of "no answer" in delivered files.
    SELECT unnest([
        '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ]) AS marker
),

-- Delivered files, cut into records and fields.
file_records AS (
    SELECT file_path, place, list_transform(
        regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM (
        SELECT file_path, unnest(records) AS record, generate_subscripts(records, 1) AS place
        FROM (
            SELECT file_path,
                regexp_extract_all(ltrim(file_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
            FROM source_files
            WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'
        )
    )
),
file_headers AS (SELECT file_path, fields AS header FROM file_records WHERE place = 1),
file_cells AS (
    SELECT file_path, place, name, if(field IN (FROM markers), NULL, field) AS field
    FROM (
        SELECT file_path, place, unnest(header) AS name, unnest(fields) AS field
        FROM file_records JOIN file_headers USING (file_path)
        WHERE place > 1 AND len(fields) <= len(header)
    )
),
delivered AS (
    SELECT file_path,
        max(field) FILTER (name = 'income') AS income,
        max(field) FILTER (name = 'employment') AS employment,
        max(field) FILTER (name = 'hrs_work') AS hrs_work,
        max(field) FILTER (name = 'race') AS race,
        max(field) FILTER (name = 'age') AS age,
        max(field) FILTER (name = 'gender') AS gender,
        max(field) FILTER (name = 'citizen') AS citizen,
        max(field) FILTER (name = 'time_to_work') AS time_to_work,
        max(field) FILTER (name = 'lang') AS lang,
        max(field) FILTER (name = 'married') AS married,
        max(field) FILTER (name = 'edu') AS edu,
        max(field) FILTER (name = 'disability') AS disability,
        max(field) FILTER (name = 'birth_qrtr') AS birth_qrtr,
        string_agg(name || '=' || field, '|' ORDER BY name || '=' || field) FILTER (name NOT IN (
            'income', 'employment', 'hrs_work', 'race', 'age', 'gender', 'citizen',
            'time_to_work', 'lang', 'married', 'edu', 'disability', 'birth_qrtr'
        )) AS extras
    FROM file_cells
    GROUP BY file_path, place
),

-- The landing layer: missing markers, faults and cleaning.
landed_text AS (
    SELECT source_id, source_file, landed_at, collected_at,
        income AS raw_income, hrs_work AS raw_hrs_work, time_to_work AS raw_time_to_work,
        age AS raw_age,
        CASE WHEN NOT list_contains(
            (SELECT list(marker) FROM markers),
            COLUMNS(* EXCLUDE (source_id, source_file, landed_at, collected_at))
        ) THEN COLUMNS(* EXCLUDE (source_id, source_file, landed_at, collected_at)) END
    FROM landed_persons
),
landed_numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            COLUMNS('^(income|hrs_work|time_to_work|age)$'),
            ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        ) AND isfinite(TRY_CAST(COLUMNS('^(income|hrs_work|time_to_work|age)$') AS DOUBLE))
        THEN TRY_CAST(COLUMNS('^(income|hrs_work|time_to_work|age)$') AS DOUBLE) END AS "\1_number"
    FROM landed_text
),
landed_checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN age IS NULL THEN 'age_missing'
             WHEN age_number IS NULL OR abs(age_number) >= 2147483648 THEN 'age_invalid' END,
        CASE WHEN hrs_work IS NOT NULL AND hrs_work_number IS NULL THEN 'hrs_work_invalid' END,
        CASE WHEN income IS NOT NULL AND income_number IS NULL THEN 'income_invalid' END,
        CASE WHEN time_to_work IS NOT NULL AND time_to_work_number IS NULL
             THEN 'time_to_work_invalid' END
    ) AS reasons,
    if(hrs_work_number > 0, 'employed', employment) AS final_employment
    FROM landed_numbers
),
landed_good AS (
    SELECT *,
        if(final_employment = 'employed', coalesce(time_to_work_number, 0), time_to_work_number)
            AS final_commute,
        CASE birth_qrtr WHEN 'jan thru mar' THEN 'q1' WHEN 'apr thru jun' THEN 'q2'
            WHEN 'jul thru sep' THEN 'q3' WHEN 'oct thru dec' THEN 'q4' END AS quarter_code
    FROM landed_checked
    WHERE reasons = ''
),
landed_clean AS (
    SELECT source_id, source_file, landed_at,
        income_number AS income, hrs_work_number AS hrs_work, final_commute AS time_to_work,
        quarter_code AS birth_qrtr, final_employment AS employment, race, gender, lang, edu,
        citizen IS DISTINCT FROM 'no' AS citizen,
        married IS DISTINCT FROM 'no' AS married,
        disability IS DISTINCT FROM 'no' AS disability,
        trunc(age_number)::BIGINT AS age
    FROM landed_good
),

-- The staging area and its persons.
staged_rows AS (
    SELECT row_id, source_id, source_file, processed_at,
        if(isnan(income), NULL, income) AS income,
        if(isnan(hrs_work), NULL, hrs_work) AS hrs_work,
        if(isnan(time_to_work), NULL, time_to_work) AS time_to_work,
        nullif(birth_qrtr, 'NaN') AS birth_qrtr, nullif(employment, 'NaN') AS employment,
        nullif(race, 'NaN') AS race, nullif(gender, 'NaN') AS gender,
        nullif(lang, 'NaN') AS lang, nullif(edu, 'NaN') AS edu,
        citizen, married, disability, age,
        CASE WHEN age < 16 THEN 'child' WHEN age < 18 THEN 'adolescent'
            WHEN age < 30 THEN 'young_adult' WHEN age < 65 THEN 'adult' ELSE 'senior'
        END AS age_group
    FROM staged_persons
),
staged_scored AS (
    SELECT *,
        coalesce(employment = 'employed' AND hrs_work > 0 AND income > 0, false) AS paid_worker,
        CASE WHEN income < 30000 THEN 'very low' WHEN income < 50000 THEN 'low'
            WHEN income < 100000 THEN 'mid' WHEN income < 200000 THEN 'high'
            WHEN income IS NOT NULL THEN 'very high' END AS income_category,
        CASE WHEN time_to_work + hrs_work IS NOT NULL THEN
            25 * pow(least(time_to_work / 60, 1), 2) * least(hrs_work / 60, 1)
                * if(age >= 65, 1.5, 1)
        END AS commute_stress,
        CASE WHEN income + hrs_work IS NOT NULL THEN (
            40 * least(hrs_work / 60, 1) + CASE WHEN income <= 0 THEN 40 WHEN income < 20000 THEN 30
                WHEN income < 50000 THEN 20 WHEN income < 100000 THEN 10 ELSE 5 END
        ) * if(age >= 65, 1.3, 1) END AS employment_stress
    FROM staged_rows
),
staged_copies AS (
    SELECT *, if(employment = 'employed', min(row_id) OVER (
        PARTITION BY income, hrs_work, time_to_work, birth_qrtr, employment, race, gender, lang,
            edu, citizen, married, disability, age
    ), row_id) AS original
    FROM staged_scored
),
persons AS (SELECT * FROM staged_copies WHERE row_id = original),
person_answers AS (
    SELECT row_id, income, hrs_work, time_to_work, birth_qrtr, employment, race, gender, lang, edu,
        citizen, married, disability, age
    FROM persons
),
person_labels AS (
    SELECT age,
        unnest(['dim_employment', 'dim_race', 'dim_gender', 'dim_lang', 'dim_education',
            'dim_birth_qrtr']) AS dim_table,
        unnest([employment, race, gender, lang, edu, birth_qrtr]) AS label
    FROM persons
),
label_usage AS (
    SELECT dim_table, label, count(*) AS fact_rows, sum(age)::BIGINT AS age_sum
    FROM person_labels
    GROUP BY ALL
),

-- The earlier load.
prior_labels AS (
    SELECT 'dim_employment' AS dim_table, employment_text AS label, id FROM prior_dim_employment
    UNION ALL SELECT 'dim_race', race_text, id FROM prior_dim_race
    UNION ALL SELECT 'dim_gender', gender_text, id FROM prior_dim_gender
    UNION ALL SELECT 'dim_lang', lang_text, id FROM prior_dim_lang
    UNION ALL SELECT 'dim_education', education_text, id FROM prior_dim_education
    UNION ALL SELECT 'dim_birth_qrtr', birth_qrtr_text, id FROM prior_dim_birth_qrtr
),
stored_answers AS (
    SELECT fact.id,
        if(isnan(income), NULL, income) AS income,
        if(isnan(hrs_work), NULL, hrs_work) AS hrs_work,
        if(isnan(time_to_work), NULL, time_to_work) AS time_to_work,
        (SELECT birth_qrtr_text FROM prior_dim_birth_qrtr d WHERE d.id = birth_qrtr_id)
            AS birth_qrtr,
        (SELECT employment_text FROM prior_dim_employment d WHERE d.id = employment_id)
            AS employment,
        (SELECT race_text FROM prior_dim_race d WHERE d.id = race_id) AS race,
        (SELECT gender_text FROM prior_dim_gender d WHERE d.id = gender_id) AS gender,
        (SELECT lang_text FROM prior_dim_lang d WHERE d.id = lang_id) AS lang,
        (SELECT education_text FROM prior_dim_education d WHERE d.id = education_id) AS edu,
        citizen, married, disability, age::BIGINT AS age, created_at
    FROM prior_fact AS fact
),
stored_persons AS (
    SELECT *,
        CASE WHEN age < 16 THEN 'child' WHEN age < 18 THEN 'adolescent'
            WHEN age < 30 THEN 'young_adult' WHEN age < 65 THEN 'adult' ELSE 'senior'
        END AS age_group,
        coalesce(employment = 'employed' AND hrs_work > 0 AND income > 0, false) AS paid_worker
    FROM stored_answers
)
