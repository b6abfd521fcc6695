-- Oldest-first position per community and kind; then id, then seq; no time last.
WITH r AS (
    SELECT 'posts' AS kind, seq, id, subreddit, CAST(trunc(TRY_CAST(created_utc AS DECIMAL(38,9))) AS BIGINT) AS created_s FROM posts
    UNION ALL
    SELECT 'comments' AS kind, seq, id, subreddit, CAST(trunc(TRY_CAST(created_utc AS DECIMAL(38,9))) AS BIGINT) AS created_s FROM comments
)
SELECT kind, seq, subreddit,
       row_number() OVER (PARTITION BY subreddit, kind ORDER BY created_s ASC NULLS LAST, id, seq) AS position
FROM r
