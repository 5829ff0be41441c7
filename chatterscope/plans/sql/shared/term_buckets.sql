-- 32-bit Murmur3 with seed 42, modulo 500. Each byte after the last full block is sign-extended to a block of its own.
-- uses: text_terms
WITH bytes AS (
    SELECT term, strlen(term) AS size,
        list_transform(regexp_extract_all(hex(encode(term)), '..'), lambda pair: ('0x' || pair)::BIGINT) AS b
    FROM (SELECT DISTINCT term FROM text_terms WHERE matching)
), blocks AS (
    SELECT term, size, list_transform(
        list_transform(range(1, size - 2, 4), lambda i: b[i] + (b[i + 1] << 8) + (b[i + 2] << 16) + (b[i + 3] << 24))
            || list_transform(b[size // 4 * 4 + 1:], lambda tail: tail + (tail >= 128)::INT * 4294967040),
        lambda block: block::HUGEINT * 3432918353 % 4294967296) AS scaled
    FROM bytes
), absorbed AS (
    SELECT term, xor(size::HUGEINT, list_reduce(
        list_transform(scaled, lambda k: (k * 32768 % 4294967296 + (k >> 17)) * 461845907 % 4294967296),
        lambda h, k: ((xor(h, k) * 8192 % 4294967296 + (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296,
        42::HUGEINT)) AS h
    FROM blocks
), mixed_once AS (
    SELECT term, xor(h, h >> 16) * 2246822507 % 4294967296 AS h FROM absorbed
), mixed_twice AS (
    SELECT term, xor(h, h >> 13) * 3266489909 % 4294967296 AS h FROM mixed_once
)
SELECT term, xor(h, h >> 16) - (h >> 31) * 4294967296 AS signed_hash, ((signed_hash % 500 + 500) % 500)::INT AS bucket
FROM mixed_twice
