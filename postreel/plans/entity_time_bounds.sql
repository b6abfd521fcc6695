-- Epoch-ms range of every valid request.
WITH r AS (
    SELECT 'posts' AS kind, seq, id, subreddit, author, CAST(trunc(TRY_CAST(created_utc AS DECIMAL(38,9))) AS BIGINT) AS created_s FROM posts
    UNION ALL
    SELECT 'comments' AS kind, seq, id, subreddit, author, CAST(trunc(TRY_CAST(created_utc AS DECIMAL(38,9))) AS BIGINT) AS created_s FROM comments
), er AS (
    SELECT 'subreddit' AS entity_type, subreddit AS name, kind, seq, id, created_s FROM r WHERE subreddit IS NOT NULL
    UNION ALL
    SELECT 'author' AS entity_type, author AS name, kind, seq, id, created_s FROM r WHERE author IS NOT NULL
), prof AS (
    SELECT entity_type, name, min(created_s) AS earliest_s,
           count(DISTINCT id) FILTER (WHERE kind = 'posts') AS n_posts,
           count(DISTINCT id) FILTER (WHERE kind = 'comments') AS n_comments
    FROM er GROUP BY entity_type, name
), val AS (
    SELECT e.request_id, e.entity_type, e.name, e.start_date, e.end_date,
           CASE WHEN e.entity_type IS NULL OR e.entity_type NOT IN ('subreddit', 'author') THEN 'invalid_type'
                WHEN coalesce(length(e.name), 0) < 2 THEN 'too_short'
                WHEN p.name IS NULL THEN 'not_found'
                WHEN (e.start_date IS NOT NULL AND NOT coalesce(regexp_matches(e.start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_STRPTIME(e.start_date, '%Y-%m-%d') IS NOT NULL, false)) OR (e.end_date IS NOT NULL AND NOT coalesce(regexp_matches(e.end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_STRPTIME(e.end_date, '%Y-%m-%d') IS NOT NULL, false)) THEN 'bad_date'
                ELSE 'ok' END AS status,
           p.earliest_s, p.n_posts, p.n_comments
    FROM entities e LEFT JOIN prof p ON p.entity_type = e.entity_type AND p.name = e.name
), bounds AS (
    SELECT request_id, entity_type, name,
           CASE WHEN start_date IS NOT NULL THEN epoch_ms(CAST(CAST(start_date AS DATE) AS TIMESTAMP))
                ELSE CAST(floor(earliest_s / 86400.0) AS BIGINT) * 86400000 END AS start_ms,
           CASE WHEN end_date IS NOT NULL THEN epoch_ms(CAST(CAST(end_date AS DATE) AS TIMESTAMP)) END AS end_ms
    FROM val WHERE status = 'ok'
), exported AS (
    SELECT b.request_id, er.kind, er.seq, er.id, er.created_s
    FROM bounds b JOIN er ON er.entity_type = b.entity_type AND er.name = b.name
    WHERE er.created_s IS NOT NULL AND er.created_s * 1000 >= b.start_ms
      AND (b.end_ms IS NULL OR er.created_s * 1000 < b.end_ms)
)
SELECT request_id, start_ms, end_ms FROM bounds
