-- uses: bucket_counts
SELECT id AS post_id, bucket, tf FROM bucket_counts WHERE origin = 'feed'
