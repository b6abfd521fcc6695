-- Flair posts on a media site or flagged as video.
WITH p AS (
    SELECT *, regexp_replace(lower(domain), '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS d0 FROM posts
), u AS (
    SELECT *, CASE WHEN d0 IS NULL OR d0 = '' THEN 'N/A'
                   WHEN d0 IN ('youtu.be', 'm.youtube.com', 'music.youtube.com') THEN 'youtube.com'
                   WHEN d0 IN ('m.soundcloud.com', 'on.soundcloud.com') THEN 'soundcloud.com'
                   WHEN d0 = 'x.com' THEN 'twitter.com'
                   ELSE d0 END AS domain_unified
    FROM p
), cand AS (
    SELECT *, CASE WHEN domain_unified = 'v.redd.it' THEN 'video'
                   WHEN domain_unified IN ('suno.com', 'cdn1.suno.ai') THEN 'song'
                   ELSE 'generic' END AS route
    FROM u
    WHERE link_flair_text IN ('Song - Audio Upload', 'Song - Human Written Lyrics', 'Song', 'Meme Song')
      AND (domain_unified IN ('v.redd.it', 'youtube.com', 'suno.com', 'cdn1.suno.ai', 'soundcloud.com')
           OR coalesce(is_video, false))
)
SELECT seq, domain_unified, is_video FROM cand
