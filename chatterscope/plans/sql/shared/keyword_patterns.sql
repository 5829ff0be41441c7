-- Each keyword with its whole-word pattern.
-- uses: list_entries
SELECT DISTINCT entry AS keyword, '(^|[ \t-\r])' || regexp_escape(entry) || '([ \t-\r]|$)' AS pattern
FROM list_entries
WHERE list_name = 'keywords'
