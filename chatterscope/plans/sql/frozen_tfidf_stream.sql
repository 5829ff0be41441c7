-- uses: bucket_counts corpus_weights
SELECT id AS post_id, bucket, tf * idf AS tfidf
FROM bucket_counts JOIN corpus_weights USING (bucket)
WHERE origin = 'feed'
