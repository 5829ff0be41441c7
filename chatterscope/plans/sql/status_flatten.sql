-- uses: latest_statuses
SELECT * EXCLUDE (fetched_at) FROM latest_statuses
