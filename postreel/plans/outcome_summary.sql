-- Counts and shares of both URL harvests.
WITH k_c AS (
    SELECT seq, url, id, coalesce(nullif(regexp_extract(url, '(?:^|/)song/(' || '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}' || ')(?:/|$)', 1), ''), nullif(regexp_extract(url, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}', 0), '')) AS song_id FROM posts WHERE regexp_matches(url, 'suno.com')
), t_c AS (
    SELECT *, CASE WHEN song_id IS NULL THEN NULL
                   WHEN id IS NULL OR id = '' THEN 'suno/' || song_id || '.mp3'
                   ELSE 'suno/' || id || '_' || song_id || '.mp3' END AS target_path,
              'https://cdn1.suno.ai/' || song_id || '.mp3' AS fetch_url
    FROM k_c
), present_c AS (
    SELECT path FROM media_files
    WHERE length > 0
      AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
      AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
), m_c AS (
    SELECT t_c.*, (pr.path IS NOT NULL) AS present FROM t_c LEFT JOIN present_c pr ON pr.path = t_c.target_path
), need_c AS (
    SELECT seq, target_path, fetch_url FROM m_c WHERE song_id IS NOT NULL AND NOT present
), answers_c AS (
    SELECT url, http_status, content_type, n_bytes
    FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY response_id) AS attempt FROM http_responses)
    WHERE attempt <= 6 AND http_status NOT IN (500, 502, 503, 504)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id) = 1
), targets_c AS (
    SELECT DISTINCT target_path FROM need_c WHERE target_path IS NOT NULL
), urls_c AS (
    SELECT target_path, fetch_url, min(seq) AS o FROM need_c WHERE fetch_url IS NOT NULL GROUP BY ALL
), tried_c AS (
    SELECT u.target_path, u.fetch_url, u.o, a.http_status, a.n_bytes,
           coalesce(a.http_status = 200 AND NOT coalesce(starts_with(lower(a.content_type), 'text/html'), false)
                    AND NOT list_contains(string_split(u.target_path, '/'), '..'), false) AS good
    FROM urls_c u LEFT JOIN answers_c a ON a.url = u.fetch_url
), pick_c AS (
    SELECT * FROM tried_c
    QUALIFY row_number() OVER (PARTITION BY target_path ORDER BY good DESC, CASE WHEN good THEN o ELSE -o END) = 1
), fm_c AS (
    SELECT t.target_path, p.fetch_url, coalesce(p.good, false) AS ok, p.http_status,
           CASE WHEN p.good THEN p.n_bytes END AS n_bytes,
           CASE WHEN coalesce(p.good, false) THEN NULL WHEN p.http_status = 200 THEN 'not_media' ELSE 'failed' END AS error
    FROM targets_c t LEFT JOIN pick_c p USING (target_path)
), col_c AS (
    SELECT m_c.seq, m_c.url, m_c.id,
           CASE WHEN m_c.song_id IS NULL THEN 'failed' WHEN m_c.present OR fm_c.ok THEN 'success' ELSE 'failed' END AS status,
           CASE WHEN m_c.song_id IS NOT NULL AND (m_c.present OR fm_c.ok) THEN m_c.target_path END AS filepath,
           (m_c.song_id IS NOT NULL AND m_c.present) AS reused
    FROM m_c LEFT JOIN fm_c ON fm_c.target_path = m_c.target_path
), l_l AS (
    SELECT line_id, list_name, url
    FROM (SELECT line_id, list_name, regexp_replace(line, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS url FROM url_lines)
    WHERE url <> ''
), s_l AS (
    SELECT *, contains(url, 'suno.com') AS screened,
              CASE WHEN contains(url, 'suno.com') THEN coalesce(nullif(regexp_extract(url, '(?:^|/)song/(' || '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}' || ')(?:/|$)', 1), ''), nullif(regexp_extract(url, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}', 0), '')) END AS song_id
    FROM l_l
), t_l AS (
    SELECT *, 'suno/' || song_id || '.mp3' AS target_path, 'https://cdn1.suno.ai/' || song_id || '.mp3' AS fetch_url FROM s_l
), present_l AS (
    SELECT path FROM media_files
    WHERE length > 0
      AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
      AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
), m_l AS (
    SELECT t_l.*, (pr.path IS NOT NULL) AS present FROM t_l LEFT JOIN present_l pr ON pr.path = t_l.target_path
), need_l AS (
    SELECT line_id AS seq, target_path, fetch_url FROM m_l WHERE screened AND song_id IS NOT NULL AND NOT present
), answers_l AS (
    SELECT url, http_status, content_type, n_bytes
    FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY response_id) AS attempt FROM http_responses)
    WHERE attempt <= 6 AND http_status NOT IN (500, 502, 503, 504)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id) = 1
), targets_l AS (
    SELECT DISTINCT target_path FROM need_l WHERE target_path IS NOT NULL
), urls_l AS (
    SELECT target_path, fetch_url, min(seq) AS o FROM need_l WHERE fetch_url IS NOT NULL GROUP BY ALL
), tried_l AS (
    SELECT u.target_path, u.fetch_url, u.o, a.http_status, a.n_bytes,
           coalesce(a.http_status = 200 AND NOT coalesce(starts_with(lower(a.content_type), 'text/html'), false)
                    AND NOT list_contains(string_split(u.target_path, '/'), '..'), false) AS good
    FROM urls_l u LEFT JOIN answers_l a ON a.url = u.fetch_url
), pick_l AS (
    SELECT * FROM tried_l
    QUALIFY row_number() OVER (PARTITION BY target_path ORDER BY good DESC, CASE WHEN good THEN o ELSE -o END) = 1
), fm_l AS (
    SELECT t.target_path, p.fetch_url, coalesce(p.good, false) AS ok, p.http_status,
           CASE WHEN p.good THEN p.n_bytes END AS n_bytes,
           CASE WHEN coalesce(p.good, false) THEN NULL WHEN p.http_status = 200 THEN 'not_media' ELSE 'failed' END AS error
    FROM targets_l t LEFT JOIN pick_l p USING (target_path)
), lst_l AS (
    SELECT m_l.line_id, m_l.list_name, m_l.url,
           CASE WHEN NOT m_l.screened THEN 'skipped' WHEN m_l.song_id IS NULL THEN 'failed'
                WHEN m_l.present OR fm_l.ok THEN 'success' ELSE 'failed' END AS status,
           CASE WHEN m_l.screened AND m_l.song_id IS NOT NULL AND (m_l.present OR fm_l.ok) THEN m_l.target_path END AS filepath,
           (m_l.screened AND m_l.song_id IS NOT NULL AND m_l.present) AS reused
    FROM m_l LEFT JOIN fm_l ON fm_l.target_path = m_l.target_path
)
SELECT 'url_column' AS job, count(*) FILTER (WHERE status = 'success') AS success,
       count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status IN ('success', 'failed', 'skipped')) AS total,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE status = 'success') / count(*) END AS success_pct,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE status = 'failed') / count(*) END AS failed_pct,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE status = 'skipped') / count(*) END AS skipped_pct
FROM col_c
UNION ALL
SELECT 'url_list' AS job, count(*) FILTER (WHERE status = 'success') AS success,
       count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status IN ('success', 'failed', 'skipped')) AS total,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE status = 'success') / count(*) END AS success_pct,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE status = 'failed') / count(*) END AS failed_pct,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE status = 'skipped') / count(*) END AS skipped_pct
FROM lst_l
