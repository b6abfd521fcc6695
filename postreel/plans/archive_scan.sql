-- Each request stream's records once, first occurrence kept.
WITH usable AS (
    SELECT page_id, entity_type, name, kind, body FROM search_pages WHERE (http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_extract_string(body, '$.error'), '') = '' ELSE false END)
), el AS (
    SELECT page_id, entity_type, name, kind, body,
           unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.data')), 0) AS BIGINT))) AS pos
    FROM usable
), rec AS (
    SELECT page_id, entity_type, name, kind, CAST(pos AS INTEGER) AS pos,
           json_extract_string(body, '$.data[' || pos || '].id') AS id,
           CASE WHEN json_type(body, '$.data[' || pos || '].created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(trunc(CAST(json_extract_string(body, '$.data[' || pos || '].created_utc') AS DOUBLE)) AS BIGINT)
           END AS created_s
    FROM el
), scan AS (
    SELECT entity_type, name, kind, id, created_s, page_id
    FROM (SELECT *, row_number() OVER (PARTITION BY entity_type, name, kind, id ORDER BY page_id, pos) AS rn
          FROM rec WHERE created_s IS NOT NULL AND id IS NOT NULL)
    WHERE rn = 1
)
SELECT * FROM scan
