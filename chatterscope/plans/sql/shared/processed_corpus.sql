-- uses: processed_rows
SELECT id AS row_id, * EXCLUDE (origin, id) FROM processed_rows WHERE origin = 'stored'
