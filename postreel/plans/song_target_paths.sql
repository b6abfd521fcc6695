-- Song file names of the kept URL rows: suno/<id>_<song id>.mp3, or without the id prefix.
WITH k AS (
    SELECT seq, id,
           coalesce(nullif(regexp_extract(url, '(?:^|/)song/(' || '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}' || ')(?:/|$)', 1), ''),
                    nullif(regexp_extract(url, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}', 0), '')) AS song_id
    FROM posts WHERE regexp_matches(url, 'suno.com')
)
SELECT seq, song_id,
       CASE WHEN song_id IS NULL THEN NULL
            WHEN id IS NULL OR id = '' THEN 'suno/' || song_id || '.mp3'
            ELSE 'suno/' || id || '_' || song_id || '.mp3' END AS target_path
FROM k
