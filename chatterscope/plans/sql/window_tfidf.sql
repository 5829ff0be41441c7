-- uses: bucket_counts post_windows window_weights
SELECT window_end, post_id, bucket, tf * idf AS tfidf
FROM bucket_counts JOIN post_windows ON id = post_id JOIN window_weights USING (window_end, bucket)
WHERE origin = 'feed'
