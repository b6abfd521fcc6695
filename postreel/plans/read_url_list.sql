-- Non-blank URL-list lines, stripped of outer white space.
SELECT line_id, list_name, url
FROM (SELECT line_id, list_name, regexp_replace(line, '^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS url FROM url_lines)
WHERE url <> ''
