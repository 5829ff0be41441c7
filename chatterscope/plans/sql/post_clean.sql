-- uses: cleaned_texts
SELECT id AS post_id, text, clean_text FROM cleaned_texts WHERE origin = 'feed'
