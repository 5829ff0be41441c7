-- uses: corpus_weights
SELECT * FROM corpus_weights
