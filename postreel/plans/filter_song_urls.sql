-- Rows whose URL matches the regular expression suno.com.
SELECT seq, id, url FROM posts WHERE regexp_matches(url, 'suno.com')
