-- uses: list_entries
SELECT list_name, entry, lower(entry) AS folded, count(*) AS line_count, min(line_id) AS first_line_id
FROM list_entries
GROUP BY ALL
