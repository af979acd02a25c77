-- Every upload notice once, with its route.
SELECT DISTINCT notice_id, notified_at, bucket, name,
    split_part(name, '/', 1) AS top_folder,
    CASE WHEN top_folder <> 'inbox1' THEN 'wrong_folder'
        WHEN contains(content_type, 'csv') THEN 'ingest'
        ELSE 'not_csv' END AS route
FROM upload_notices
