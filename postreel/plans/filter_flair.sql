-- Posts whose flair is exactly one of the song flairs.
SELECT seq, link_flair_text
FROM posts
WHERE link_flair_text IN ('Song - Audio Upload', 'Song - Human Written Lyrics', 'Song', 'Meme Song')
