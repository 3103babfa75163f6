-- The five names with most versions per zone, ties by name bytes.
WITH c AS (SELECT zone, file_name, count(*) AS versions FROM drop_files GROUP BY zone, file_name),
r AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY versions DESC, encode(file_name)) AS rank FROM c)
SELECT zone, CAST(rank AS INTEGER) AS rank, file_name, versions FROM r WHERE rank <= 5
