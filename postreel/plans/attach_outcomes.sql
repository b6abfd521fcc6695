-- Manifest outcomes written back onto every post by seq.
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
), named AS (
    SELECT *,
           CASE WHEN url IS NULL OR url IN ('', 'No URL') THEN 'no_url' END AS skip_reason,
           regexp_replace(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', '') AS upath
    FROM cand
), segs AS (
    SELECT *, regexp_extract(upath, '([^/]*)/*$', 1) AS basename,
           string_split(regexp_replace(upath, '^/+|/+$', '', 'g'), '/') AS parts
    FROM named
), planned AS (
    SELECT seq, id, route, skip_reason, url,
           CASE route
             WHEN 'video' THEN 'reddit/' || id || '_' || substr(translate(coalesce(title, id), '\/*?:"<>|', '_________'), 1, 50) || '.mp4'
             WHEN 'song' THEN 'suno/' || id || '.mp3'
             ELSE CASE WHEN url IS NULL OR url IN ('', 'No URL') THEN NULL
                       WHEN contains(basename, '.') THEN 'others/' || translate(id, '\/*?:"<>|', '_________') || '_' || basename
                       ELSE 'others/' || translate(id, '\/*?:"<>|', '_________') || '.mp3' END
           END AS target_path,
           CASE WHEN url IS NULL OR url IN ('', 'No URL') THEN NULL
                WHEN route = 'video' THEN CASE WHEN is_video AND secure_media.reddit_video.fallback_url <> ''
                                               THEN secure_media.reddit_video.fallback_url END
                WHEN route = 'song' THEN 'https://cdn1.suno.ai/' ||
                     (CASE WHEN parts[1] = 'song' AND len(parts) >= 2 THEN parts[2]
                           ELSE nullif(regexp_extract(url, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}', 0), '') END) || '.mp3'
                ELSE url END AS fetch_url
    FROM segs
), present AS (
    SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM media_files
    WHERE length > 0
      AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
      AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
), stem AS (
    SELECT pl.seq, min(pr.path) AS stem_path
    FROM planned pl JOIN present pr
      ON pl.route = 'generic' AND split_part(pr.path, '/', 1) = 'others'
     AND starts_with(pr.file_name, translate(pl.id, '\/*?:"<>|', '_________') || '.')
    GROUP BY pl.seq
), plan AS (
    SELECT pl.*,
           CASE WHEN pl.skip_reason IS NULL THEN coalesce(s.stem_path, ex.path) END AS reused_path,
           (pl.skip_reason IS NULL AND coalesce(s.stem_path, ex.path) IS NOT NULL) AS reused
    FROM planned pl
    LEFT JOIN stem s ON s.seq = pl.seq
    LEFT JOIN present ex ON ex.path = pl.target_path
), need AS (
    SELECT seq, target_path, fetch_url FROM plan WHERE skip_reason IS NULL AND NOT reused
), answers AS (
    SELECT url, http_status, content_type, n_bytes
    FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY response_id) AS attempt FROM http_responses)
    WHERE attempt <= 6 AND http_status NOT IN (500, 502, 503, 504)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id) = 1
), targets AS (
    SELECT DISTINCT target_path FROM need WHERE target_path IS NOT NULL
), urls AS (
    SELECT target_path, fetch_url, min(seq) AS o FROM need WHERE fetch_url IS NOT NULL GROUP BY ALL
), tried AS (
    SELECT u.target_path, u.fetch_url, u.o, a.http_status, a.n_bytes,
           coalesce(a.http_status = 200 AND NOT coalesce(starts_with(lower(a.content_type), 'text/html'), false)
                    AND NOT list_contains(string_split(u.target_path, '/'), '..'), false) AS good
    FROM urls u LEFT JOIN answers a ON a.url = u.fetch_url
), pick AS (
    SELECT * FROM tried
    QUALIFY row_number() OVER (PARTITION BY target_path ORDER BY good DESC, CASE WHEN good THEN o ELSE -o END) = 1
), fm AS (
    SELECT t.target_path, p.fetch_url, coalesce(p.good, false) AS ok, p.http_status,
           CASE WHEN p.good THEN p.n_bytes END AS n_bytes,
           CASE WHEN coalesce(p.good, false) THEN NULL WHEN p.http_status = 200 THEN 'not_media' ELSE 'failed' END AS error
    FROM targets t LEFT JOIN pick p USING (target_path)
), manifest AS (
    SELECT f.seq, f.id, f.domain_unified,
           CASE WHEN pl.seq IS NULL OR pl.skip_reason IS NOT NULL THEN NULL
                WHEN pl.reused THEN pl.reused_path
                WHEN fm.ok THEN pl.target_path END AS download_path,
           CASE WHEN pl.seq IS NULL THEN NULL
                WHEN pl.skip_reason IS NOT NULL THEN 'Skipped: No valid URL found'
                WHEN pl.reused THEN 'Downloaded to: ' || pl.reused_path
                WHEN fm.ok THEN 'Downloaded to: ' || pl.target_path
                ELSE 'Failed: Download was not successful' END AS download_status,
           CASE WHEN pl.seq IS NOT NULL THEN pl.reused END AS reused
    FROM u f
    LEFT JOIN plan pl ON pl.seq = f.seq
    LEFT JOIN fm ON fm.target_path = pl.target_path
    WHERE f.link_flair_text IN ('Song - Audio Upload', 'Song - Human Written Lyrics', 'Song', 'Meme Song')
)
SELECT p.seq, m.download_path, m.download_status FROM posts p LEFT JOIN manifest m ON m.seq = p.seq
