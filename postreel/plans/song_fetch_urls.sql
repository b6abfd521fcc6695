-- Song file URL on the song CDN, from the lenient song id.
WITH p AS (
    SELECT seq, url,
           string_split(regexp_replace(
               regexp_replace(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1),
                              ';[^/]*$', ''),
               '^/+|/+$', '', 'g'), '/') AS parts
    FROM posts
)
SELECT seq,
       'https://cdn1.suno.ai/' ||
       CASE WHEN url IS NULL THEN NULL
            WHEN parts[1] = 'song' AND len(parts) >= 2 THEN parts[2]
            ELSE nullif(regexp_extract(url, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}', 0), '') END || '.mp3' AS song_url
FROM p
