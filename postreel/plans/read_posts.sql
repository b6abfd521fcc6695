-- Posts with a created second, its timestamp and the nested video URL.
SELECT seq, id, created_s, to_timestamp(created_s) AS created_at, subreddit, author, title, url, domain,
       link_flair_text, is_video, secure_media.reddit_video.fallback_url AS fallback_url
FROM (SELECT *, CAST(trunc(TRY_CAST(created_utc AS DECIMAL(38,9))) AS BIGINT) AS created_s FROM posts)
WHERE created_s IS NOT NULL
