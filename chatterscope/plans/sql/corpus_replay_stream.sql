-- uses: cleaned_texts
SELECT id AS row_id, text, clean_text FROM cleaned_texts WHERE origin = 'corpus'
