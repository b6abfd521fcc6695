-- Flair posts per unified domain.
WITH p AS (
    SELECT regexp_replace(lower(domain), '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS d
    FROM posts
    WHERE link_flair_text IN ('Song - Audio Upload', 'Song - Human Written Lyrics', 'Song', 'Meme Song')
)
SELECT CASE WHEN d IS NULL OR d = '' THEN 'N/A'
            WHEN d IN ('youtu.be', 'm.youtube.com', 'music.youtube.com') THEN 'youtube.com'
            WHEN d IN ('m.soundcloud.com', 'on.soundcloud.com') THEN 'soundcloud.com'
            WHEN d = 'x.com' THEN 'twitter.com'
            ELSE d END AS domain_unified,
       count(*) AS n_posts
FROM p
GROUP BY 1
