SELECT id, count(*) AS n_rows,
       list_sort(list(DISTINCT display_name) FILTER (WHERE display_name IS NOT NULL)) AS names
FROM directory_objects GROUP BY id HAVING count(DISTINCT display_name) >= 2
