-- needs: created
SELECT json_extract_string(response, '$.id') AS pipeline_id,
       json_extract_string(response, '$.displayName') AS pipeline_name,
       CAST(idx AS INTEGER) AS stage_order,
       json_extract_string(st, '$.id') AS stage_id,
       json_extract_string(st, '$.displayName') AS stage_name,
       json_extract_string(st, '$.description') AS description,
       CAST(json_extract(st, '$.isPublic') AS BOOLEAN) AS is_public
FROM (SELECT response, unnest(stages) AS st, generate_subscripts(stages, 1) - 1 AS idx
      FROM (SELECT response, CAST(json_extract(response, '$.stages') AS JSON[]) AS stages
            FROM created WHERE json_type(response, '$.stages') = 'ARRAY') a) s
