-- Each folder's run date, if it has one, and the files that a run would and wouldn't read.
SELECT folder,
    CASE WHEN regexp_full_match(folder, '[0-9]{8}') AND folder >= '0001'
        THEN try_strptime(folder, '%Y%m%d')::DATE END AS dt,
    dt::VARCHAR AS ds,
    CASE WHEN dt IS NOT NULL THEN 'data/events/' || folder || '/*.json.gz' END AS input_path,
    count(DISTINCT file_name) FILTER (ends_with(file_name, '.json.gz')) AS matching_files,
    count(DISTINCT file_name) FILTER (NOT ends_with(file_name, '.json.gz')) AS other_files,
    count(*) FILTER (ends_with(file_name, '.json.gz')) AS matching_lines
FROM event_lines
GROUP BY folder
