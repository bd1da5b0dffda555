SELECT row_id, if(employment = 'employed', 'compared', 'passed') AS branch FROM staged_rows
