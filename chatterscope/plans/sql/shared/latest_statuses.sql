-- uses: fetches
SELECT * FROM fetches
WHERE tweet IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC) = 1
