-- Failed search attempts: not 200, not a JSON object, or a non-empty error field.
WITH v AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
    FROM search_pages
), a AS (
    SELECT page_id, entity_type, name, kind, http_status, is_object,
           CASE WHEN is_object THEN json_extract_string(body, '$.error') END AS err
    FROM v
)
SELECT page_id, entity_type, name, kind, http_status,
       CASE WHEN http_status <> 200 THEN 'http_' || http_status
            WHEN NOT is_object THEN 'not_json'
            ELSE err END AS error
FROM a
WHERE http_status <> 200 OR NOT is_object OR coalesce(err, '') <> ''
