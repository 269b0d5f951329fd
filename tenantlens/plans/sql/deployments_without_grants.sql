-- needs: checked_grants, created
SELECT p.pipeline_id, p.pipeline_name,
       (SELECT count(*) FROM checked_grants g WHERE NOT g.is_valid AND g.pipeline_id = p.pipeline_id)
         AS n_invalid_requests
FROM (SELECT json_extract_string(response, '$.id') AS pipeline_id,
             min(json_extract_string(response, '$.displayName')) AS pipeline_name
      FROM created GROUP BY 1) p
WHERE NOT EXISTS (SELECT 1 FROM checked_grants g WHERE g.is_valid AND g.pipeline_id = p.pipeline_id)
