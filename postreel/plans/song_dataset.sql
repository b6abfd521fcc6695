-- One row per posted song: figures of its posts, and the first of its stored files.
WITH latest AS (
    SELECT *, CAST(trunc(TRY_CAST(created_utc AS DECIMAL(38, 9))) AS BIGINT) AS created_s
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC, seq DESC) AS rn FROM posts)
    WHERE rn = 1
), ids AS (
    SELECT *,
           coalesce(nullif(regexp_extract(url, '(?:^|/)song/([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})(?:/|$)', 1), ''),
                    nullif(regexp_extract(url, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}', 0), '')) AS song_id,
           string_split(regexp_replace(
               regexp_replace(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1),
                              ';[^/]*$', ''), '^/+|/+$', '', 'g'), '/') AS parts
    FROM latest
), posted AS (
    SELECT *, song_id = CASE WHEN parts[1] = 'song' AND len(parts) >= 2 THEN parts[2]
                             ELSE regexp_extract(url, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}', 0)
                        END AS same_by_path
    FROM ids WHERE song_id IS NOT NULL
), present AS (
    SELECT path FROM media_files WHERE length > 0 AND NOT regexp_matches(path, '(^|/)[._][^/]*$')
), stored AS (
    SELECT song_id, min(path) AS path
    FROM posted JOIN present
      ON path = 'suno/' || song_id || '.mp3' OR path = 'suno/' || id || '_' || song_id || '.mp3'
      OR (same_by_path AND path = 'suno/' || id || '.mp3')
    GROUP BY song_id
), oldest AS (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY created_s NULLS LAST, id) AS place FROM posted
)
SELECT song_id, count(*) AS n_posts, CAST(sum(score) AS BIGINT) AS score,
       coalesce(list_sort(list(DISTINCT subreddit) FILTER (WHERE subreddit IS NOT NULL)), []) AS subreddits,
       max(id) FILTER (WHERE place = 1) AS first_post_id, max(title) FILTER (WHERE place = 1) AS title,
       max(author) FILTER (WHERE place = 1) AS author, any_value(stored.path) AS path
FROM oldest LEFT JOIN stored USING (song_id)
GROUP BY song_id
