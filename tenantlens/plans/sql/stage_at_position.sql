-- needs: created
SELECT json_extract_string(response, '$.id') AS pipeline_id,
       json_extract_string(response, '$.stages[2].id') AS stage_id
FROM created
