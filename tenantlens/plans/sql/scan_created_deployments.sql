-- needs: created
SELECT json_extract_string(response, '$.id') AS pipeline_id,
       json_extract_string(response, '$.displayName') AS pipeline_name,
       json_extract_string(response, '$.description') AS description,
       CAST(CASE WHEN json_type(response, '$.stages') = 'ARRAY'
                 THEN json_array_length(response, '$.stages') END AS INTEGER) AS n_stages
FROM created
