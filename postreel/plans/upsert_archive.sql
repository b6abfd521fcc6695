-- Newest capture per post id: largest retrieved_utc, then largest seq.
SELECT id, seq, retrieved_utc, link_flair_text, score
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC, seq DESC) AS rn FROM posts)
WHERE rn = 1
