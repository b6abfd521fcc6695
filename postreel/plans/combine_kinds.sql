-- Posts and comments in one record table.
SELECT 'posts' AS kind, seq, id, subreddit, author, CAST(trunc(TRY_CAST(created_utc AS DECIMAL(38,9))) AS BIGINT) AS created_s, title, selftext AS text FROM posts
UNION ALL
SELECT 'comments' AS kind, seq, id, subreddit, author, CAST(trunc(TRY_CAST(created_utc AS DECIMAL(38,9))) AS BIGINT) AS created_s, NULL AS title, body AS text FROM comments
