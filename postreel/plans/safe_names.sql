-- File-name-safe ids and titles: the nine unsafe characters become `_`; titles cut to 50 characters.
SELECT seq,
       translate(id, '\/*?:"<>|', '_________') AS safe_id,
       substr(translate(title, '\/*?:"<>|', '_________'), 1, 50) AS safe_title
FROM posts
