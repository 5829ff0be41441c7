-- uses: crawled_corpus
SELECT * EXCLUDE (kept) FROM crawled_corpus WHERE kept
