-- Every entry of every customer notice, and whether its file is stored.
WITH entries AS (
    SELECT *, unnest(if(len(records) > 0, range(1, len(records) + 1), [0])) AS entry_no
    FROM (SELECT DISTINCT * FROM customer_notices)
), named AS (
    SELECT notice_id, entry_no, notified_at,
        records[entry_no].s3.bucket.name AS bucket,
        records[entry_no].s3.object.key AS object_key
    FROM entries
)
SELECT named.*, file_path IS NOT NULL AS file_found, entry_no > 1 AS overlooked
FROM named LEFT JOIN customer_files ON file_path = bucket || '/' || object_key
