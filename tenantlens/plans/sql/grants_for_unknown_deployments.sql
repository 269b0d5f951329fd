-- needs: checked_grants, created
SELECT grant_id, pipeline_id, submitted_at
FROM checked_grants g
WHERE is_valid AND pipeline_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM created c WHERE json_extract_string(c.response, '$.id') = g.pipeline_id)
