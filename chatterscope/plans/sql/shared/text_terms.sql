-- uses: cleaned_texts
SELECT origin, id, matching, unnest(string_split(regexp_replace(clean_text, '[\t-\r]', ' ', 'g'), ' ')) AS term
FROM cleaned_texts
