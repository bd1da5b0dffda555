SELECT source_file, birth_qrtr AS birth_qrtr_before, quarter_code AS birth_qrtr FROM landed_good
