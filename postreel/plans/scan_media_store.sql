-- Present store files: non-empty, not hidden, not temporary.
WITH f AS (
    SELECT path, length, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM media_files
)
SELECT path, length, split_part(path, '/', 1) AS folder, file_name, split_part(file_name, '.', 1) AS stem
FROM f
WHERE length > 0 AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
