-- Direct video URL of a video post with a non-empty nested fallback URL.
SELECT seq,
       CASE WHEN is_video AND secure_media.reddit_video.fallback_url <> ''
            THEN secure_media.reddit_video.fallback_url END AS video_url
FROM posts
