-- uses: posts
SELECT post_id, lower(unnest(regexp_extract_all(text, '(?:^|[^\pL\pN_])#([\pL\pN_]+)', 1))) AS name FROM posts
