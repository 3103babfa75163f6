-- (zone, trimmed lower-cased name) groups covering two or more exact names.
SELECT zone, folded, count(DISTINCT file_name) AS names, count(*) AS versions
FROM (SELECT zone, file_name, lower(trim(file_name, ' ')) AS folded FROM drop_files)
GROUP BY zone, folded HAVING count(DISTINCT file_name) >= 2
