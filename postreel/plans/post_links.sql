-- Web link of every post.
SELECT seq,
       CASE WHEN permalink IS NOT NULL AND permalink <> '' THEN 'https://reddit.com' || permalink
            ELSE 'No Reddit URL' END AS post_link
FROM posts
