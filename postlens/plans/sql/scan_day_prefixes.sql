-- Envelope records under the day folders of the week ending 2024-01-30.
SELECT object_key, row_index, CAST(strptime(substr(object_key, 1, 10), '%Y/%m/%d') AS DATE) AS day, text FROM envelope_archive WHERE substr(object_key, 1, 11) IN ('2024/01/24/', '2024/01/25/', '2024/01/26/', '2024/01/27/', '2024/01/28/', '2024/01/29/', '2024/01/30/')
