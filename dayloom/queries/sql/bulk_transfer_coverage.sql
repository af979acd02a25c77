-- The transfers that take each stored file, and the tables that it reaches.
SELECT file_path,
    list_sort(list_distinct(list(transfer_name))) AS transfers,
    list_sort(list_distinct(list(destination_table))) AS destinations,
    CASE WHEN count(transfer_name) = 0 THEN 'unclaimed'
        WHEN count(transfer_name) > count(DISTINCT destination_table) THEN 'loaded_twice'
        ELSE 'taken' END AS state
FROM transfer_files LEFT JOIN transfer_configs ON starts_with(file_path, source_prefix)
GROUP BY file_path
