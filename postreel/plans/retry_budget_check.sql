-- Attempts, failures and the longest run of consecutive failures per request stream.
WITH a AS (
    SELECT page_id, entity_type, name, kind, (http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_extract_string(body, '$.error'), '') = '' ELSE false END) AS usable FROM search_pages
), b AS (
    SELECT *, sum(CASE WHEN usable THEN 1 ELSE 0 END) OVER (PARTITION BY entity_type, name, kind ORDER BY page_id
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM a
), runs AS (
    SELECT entity_type, name, kind, max(n) AS max_run
    FROM (SELECT entity_type, name, kind, island, count(*) AS n FROM b WHERE NOT usable GROUP BY ALL)
    GROUP BY ALL
)
SELECT entity_type, name, kind, count(*) AS attempts, count(*) FILTER (WHERE NOT usable) AS failed,
       coalesce(max(r.max_run), 0) AS max_run, coalesce(max(r.max_run), 0) >= 11 AS aborted
FROM a LEFT JOIN runs r USING (entity_type, name, kind)
GROUP BY entity_type, name, kind
