-- Rows passing each harvest filter.
WITH p AS (
    SELECT *, regexp_replace(lower(domain), '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS d0 FROM posts
), u AS (
    SELECT *, CASE WHEN d0 IS NULL OR d0 = '' THEN 'N/A'
                   WHEN d0 IN ('youtu.be', 'm.youtube.com', 'music.youtube.com') THEN 'youtube.com'
                   WHEN d0 IN ('m.soundcloud.com', 'on.soundcloud.com') THEN 'soundcloud.com'
                   WHEN d0 = 'x.com' THEN 'twitter.com'
                   ELSE d0 END AS du,
              coalesce(link_flair_text IN ('Song - Audio Upload', 'Song - Human Written Lyrics', 'Song', 'Meme Song'), false) AS flair
    FROM p
)
SELECT count(*) FILTER (WHERE flair) AS n_flair,
       count(*) FILTER (WHERE flair AND (du IN ('v.redd.it', 'youtube.com', 'suno.com', 'cdn1.suno.ai', 'soundcloud.com')
                                         OR coalesce(is_video, false))) AS n_candidates,
       count(*) FILTER (WHERE regexp_matches(url, 'suno.com')) AS n_song_urls
FROM u
