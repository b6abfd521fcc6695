-- Short labels of each entity's counts.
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
)
SELECT entity_type, name, CASE WHEN n_posts >= 1000000 THEN printf('%.1f', CAST(n_posts AS DOUBLE) / 1000000.0) || 'M' WHEN n_posts >= 1000 THEN printf('%.1f', CAST(n_posts AS DOUBLE) / 1000.0) || 'k' ELSE CAST(n_posts AS VARCHAR) END AS posts_label, CASE WHEN n_comments >= 1000000 THEN printf('%.1f', CAST(n_comments AS DOUBLE) / 1000000.0) || 'M' WHEN n_comments >= 1000 THEN printf('%.1f', CAST(n_comments AS DOUBLE) / 1000.0) || 'k' ELSE CAST(n_comments AS VARCHAR) END AS comments_label FROM prof
