WITH document_tokens AS (
    SELECT doc_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS tokens FROM documents)
), item_tokens AS (
    SELECT item_id, least(len(tokens), (len(tokens) + 10) // 2, 13) AS required,
        unnest(tokens) AS token, unnest(range(len(tokens))) AS item_place
    FROM (SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS tokens FROM benchmark)
    WHERE len(tokens) >= 8
), stretches AS (
    SELECT doc_id, item_id, place AS first_token, lead(place, required - 1) OVER (
        PARTITION BY doc_id, item_id, place - item_place ORDER BY place
    ) AS last_token
    FROM document_tokens JOIN item_tokens USING (token)
    QUALIFY last_token - first_token < 17
)
SELECT doc_id, count(first_token) > 0 AS contaminated, count(DISTINCT item_id) AS n_items,
    min(item_id) AS item_id,
    min(first_token)::INTEGER AS first_token, max(last_token)::INTEGER AS last_token
FROM documents LEFT JOIN stretches USING (doc_id)
GROUP BY doc_id
