-- Every path that is stored or named in either store, and which of the two it is.
WITH named AS (
    SELECT 'upload' AS store, bucket || '/' || name AS file_path, notice_id, notified_at
    FROM upload_notices
    UNION ALL
    SELECT 'customer', entry.s3.bucket.name || '/' || entry.s3.object.key, notice_id, notified_at
    FROM (SELECT *, unnest(records) AS entry FROM customer_notices)
), announced AS (
    SELECT store, file_path, count(DISTINCT notice_id) AS notices, max(notified_at) AS latest
    FROM named
    WHERE file_path IS NOT NULL
    GROUP BY ALL
), stored AS (
    SELECT 'upload' AS store, file_path, octet_length(content) AS size_bytes FROM upload_files
    UNION ALL
    SELECT 'customer', file_path, octet_length(content) FROM customer_files
)
SELECT store, file_path, coalesce(notices, 0) AS notices, latest AS last_notified_at, size_bytes,
    CASE WHEN latest IS NULL THEN 'unannounced'
        WHEN size_bytes IS NULL THEN 'missing'
        ELSE 'matched' END AS state
FROM announced FULL JOIN stored USING (store, file_path)
