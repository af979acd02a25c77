WITH texts AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
), groups AS (
    SELECT content,
           first(doc_id ORDER BY code_points DESC, doc_id) AS keep_id,
           count(*) AS group_size
    FROM texts
    GROUP BY content
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM texts JOIN groups USING (content)
