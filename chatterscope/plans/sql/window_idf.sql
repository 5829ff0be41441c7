-- uses: window_weights
SELECT * FROM window_weights
