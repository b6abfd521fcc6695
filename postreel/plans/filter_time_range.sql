-- Posts created in the first half of 2024 (UTC), half-open.
SELECT seq, created_s FROM (SELECT seq, CAST(trunc(TRY_CAST(created_utc AS DECIMAL(38,9))) AS BIGINT) AS created_s FROM posts)
WHERE created_s * 1000 >= 1704067200000 AND created_s * 1000 < 1719792000000
