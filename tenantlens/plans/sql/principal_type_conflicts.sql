-- needs: inventory
SELECT principal_id,
       list_sort(list(DISTINCT principal_type) FILTER (WHERE principal_type IS NOT NULL)) AS types,
       count(*) AS n_rows
FROM inventory WHERE principal_id IS NOT NULL
GROUP BY principal_id HAVING count(DISTINCT principal_type) >= 2
