SELECT source_file, income, hrs_work, time_to_work, birth_qrtr, employment, race, gender, lang, edu,
    citizen, married, disability, age
FROM landed_text
