-- Posts created before the latest post of their community captured strictly earlier.
WITH t AS (
    SELECT seq, subreddit, retrieved_utc, CAST(trunc(TRY_CAST(created_utc AS DECIMAL(38,9))) AS BIGINT) AS created_s FROM posts WHERE CAST(trunc(TRY_CAST(created_utc AS DECIMAL(38,9))) AS BIGINT) IS NOT NULL
), c AS (
    SELECT *, max(created_s) OVER (PARTITION BY subreddit ORDER BY retrieved_utc
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_s
    FROM t
)
SELECT seq, subreddit, created_s, cursor_s, cursor_s - created_s AS behind_s FROM c WHERE created_s < cursor_s
