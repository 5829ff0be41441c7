-- uses: list_entries
SELECT DISTINCT lower(entry) AS account FROM list_entries WHERE list_name = 'watchlist'
