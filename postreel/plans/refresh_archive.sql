-- Every held or answered record once: the later of the held copy and the newest answer, field by field.
WITH held AS (
    SELECT *, CAST(trunc(TRY_CAST(created_utc AS DECIMAL(38, 9))) AS BIGINT) AS created_s
    FROM (SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY retrieved_utc DESC, seq DESC) AS rn
          FROM (SELECT 'posts' AS kind, id, retrieved_utc, seq, created_utc, author, title, score FROM posts
                UNION ALL
                SELECT 'comments', id, retrieved_utc, seq, created_utc, author, NULL, NULL FROM comments))
    WHERE rn = 1
), pages AS (
    SELECT kind, page_id, received_at, false AS sliced, http_status, body FROM search_pages
    UNION ALL
    SELECT kind, page_id, received_at, true, http_status, body FROM slice_pages
), usable AS (
    SELECT * FROM pages
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                          AND coalesce(json_extract_string(body, '$.error'), '') = '' ELSE false END
), records AS (
    SELECT kind, page_id, received_at, sliced, unnest(json_extract(body, '$.data[*]')) AS record,
           unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.data')), 0) AS BIGINT))) AS pos
    FROM usable
), answers AS (
    SELECT kind, record->>'$.id' AS id, received_at, record,
           CASE WHEN json_type(record, '$.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(trunc(CAST(record->>'$.created_utc' AS DOUBLE)) AS BIGINT) END AS created_s,
           row_number() OVER (PARTITION BY kind, record->>'$.id'
                              ORDER BY received_at DESC, sliced DESC, page_id DESC, pos DESC) AS rn
    FROM records WHERE record->>'$.id' IS NOT NULL
), answered AS (
    SELECT kind, id, received_at, created_s, record->>'$.author' AS author,
           CASE WHEN kind = 'posts' THEN record->>'$.title' END AS title,
           CASE WHEN kind = 'posts' THEN TRY_CAST(record->>'$.score' AS BIGINT) END AS score
    FROM answers WHERE rn = 1
), joined AS (
    SELECT kind, id, h, a,
           CASE WHEN h.retrieved_utc IS NULL THEN 'added'
                WHEN epoch_us(a.received_at) > h.retrieved_utc * 1000000 THEN 'updated' ELSE 'kept' END AS action
    FROM held h FULL JOIN answered a USING (kind, id)
)
SELECT kind, id, action,
       CASE action WHEN 'kept' THEN coalesce(h.created_s, a.created_s) ELSE coalesce(a.created_s, h.created_s) END AS created_s,
       CASE action WHEN 'kept' THEN coalesce(h.author, a.author) ELSE coalesce(a.author, h.author) END AS author,
       CASE action WHEN 'kept' THEN coalesce(h.title, a.title) ELSE coalesce(a.title, h.title) END AS title,
       CASE action WHEN 'kept' THEN coalesce(h.score, a.score) ELSE coalesce(a.score, h.score) END AS score
FROM joined
WHERE coalesce(h.created_s, a.created_s) IS NOT NULL
