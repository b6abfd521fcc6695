-- What becomes of each stored song file when every song keeps one, named by its id.
WITH files AS (
    SELECT path, length, path[6:-5] AS name FROM media_files
    WHERE starts_with(path, 'suno/') AND ends_with(path, '.mp3')
      AND length > 0 AND NOT regexp_matches(path, '(^|/)[._][^/]*$')
), latest AS (
    SELECT id, url,
           string_split(regexp_replace(
               regexp_replace(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1),
                              ';[^/]*$', ''), '^/+|/+$', '', 'g'), '/') AS parts
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC, seq DESC) AS rn FROM posts)
    WHERE rn = 1
), linked AS (
    SELECT id, CASE WHEN parts[1] = 'song' AND len(parts) >= 2 THEN parts[2]
                    ELSE regexp_extract(url, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}', 0) END AS link
    FROM latest
), named AS (
    SELECT path, length, CASE
        WHEN regexp_full_match(string_split(name, '_')[-1], '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
            THEN string_split(name, '_')[-1]
        WHEN regexp_full_match(link, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN link END AS song_id
    FROM files LEFT JOIN linked ON id = name
), ranked AS (
    SELECT *, 'suno/' || song_id || '.mp3' AS library,
           row_number() OVER (PARTITION BY song_id ORDER BY path <> 'suno/' || song_id || '.mp3', length DESC, path) AS place
    FROM named
)
SELECT path, song_id,
       CASE WHEN song_id IS NULL OR path = library THEN 'keep' WHEN place = 1 THEN 'rename' ELSE 'delete' END AS action,
       CASE WHEN song_id IS NULL OR place = 1 THEN coalesce(library, path) END AS new_path
FROM ranked
