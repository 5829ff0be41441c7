-- The deliveries with a payload. An ill-formed one is cut into characters and maximal ill-formed parts, byte by byte.
SELECT post_id, message_id, published_at, received_at, account, try(decode(payload)) IS NOT NULL AS valid_utf8,
    coalesce(try(decode(payload)), array_to_string(list_transform(
        regexp_extract_all(hex(payload), replace(
            '(?:C[2-9A-F]|D.)t?|(?:E0[AB].|ED[89].|E[1-9ABCEF]t)t?|(?:F0[9AB].|F[1-3]t|F48.)t{0,2}|..',
            't', '(?:[89AB].)')),
        lambda part: coalesce(try(decode(unhex(part))), chr(65533))), '')) AS text
FROM messages
WHERE payload IS NOT NULL
