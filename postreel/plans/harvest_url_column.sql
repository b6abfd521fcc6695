-- Outcome of every song URL of the posts' URL column.
WITH k AS (
    SELECT seq, url, id, coalesce(nullif(regexp_extract(url, '(?:^|/)song/(' || '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}' || ')(?:/|$)', 1), ''), nullif(regexp_extract(url, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}', 0), '')) AS song_id FROM posts WHERE regexp_matches(url, 'suno.com')
), t AS (
    SELECT *, CASE WHEN song_id IS NULL THEN NULL
                   WHEN id IS NULL OR id = '' THEN 'suno/' || song_id || '.mp3'
                   ELSE 'suno/' || id || '_' || song_id || '.mp3' END AS target_path,
              'https://cdn1.suno.ai/' || song_id || '.mp3' AS fetch_url
    FROM k
), present AS (
    SELECT path FROM media_files
    WHERE length > 0
      AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
      AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
), m AS (
    SELECT t.*, (pr.path IS NOT NULL) AS present FROM t LEFT JOIN present pr ON pr.path = t.target_path
), need AS (
    SELECT seq, target_path, fetch_url FROM m WHERE song_id IS NOT NULL AND NOT present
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
), col AS (
    SELECT m.seq, m.url, m.id,
           CASE WHEN m.song_id IS NULL THEN 'failed' WHEN m.present OR fm.ok THEN 'success' ELSE 'failed' END AS status,
           CASE WHEN m.song_id IS NOT NULL AND (m.present OR fm.ok) THEN m.target_path END AS filepath,
           (m.song_id IS NOT NULL AND m.present) AS reused
    FROM m LEFT JOIN fm ON fm.target_path = m.target_path
)
SELECT seq, url, id, status, filepath, reused FROM col
