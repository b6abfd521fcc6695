-- URL-list entries, skipped when they lack the literal text suno.com.
SELECT line_id, url, CASE WHEN NOT contains(url, 'suno.com') THEN 'other_site' END AS skip_reason
FROM (SELECT line_id, regexp_replace(line, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS url FROM url_lines)
WHERE url <> ''
