-- needs: checked_specs, created
WITH wanted AS (
  SELECT json_extract_string(payload, '$.displayName') AS name, spec_id, json_extract_string(payload, '$.description') AS description,
         CAST(json_extract(payload, '$.stages') AS JSON[]) AS stages
  FROM checked_specs WHERE is_valid
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY submitted_at DESC, spec_id DESC) = 1
),
existing AS (
  SELECT json_extract_string(response, '$.displayName') AS name, json_extract_string(response, '$.id') AS pipeline_id,
         json_extract_string(response, '$.description') AS description,
         CASE WHEN json_type(response, '$.stages') = 'ARRAY' THEN CAST(json_extract(response, '$.stages') AS JSON[]) ELSE [] END AS stages
  FROM created WHERE json_extract_string(response, '$.id') IS NOT NULL
),
paired AS (
  SELECT coalesce(w.name, e.name) AS display_name, w.spec_id, e.pipeline_id,
         w.description IS DISTINCT FROM e.description AS text_differs,
         list_filter(range(greatest(len(w.stages), len(e.stages))), lambda i:
           i >= len(w.stages) OR i >= len(e.stages)
           OR json_extract_string(w.stages[i + 1], '$.displayName') IS DISTINCT FROM json_extract_string(e.stages[i + 1], '$.displayName')
           OR json_extract_string(w.stages[i + 1], '$.description') IS DISTINCT FROM json_extract_string(e.stages[i + 1], '$.description')
           OR json_extract_string(w.stages[i + 1], '$.isPublic') IS DISTINCT FROM json_extract_string(e.stages[i + 1], '$.isPublic')) AS stages_differ
  FROM wanted w FULL JOIN existing e ON w.name = e.name
)
SELECT display_name, spec_id, pipeline_id,
       CASE WHEN pipeline_id IS NULL THEN 'to_create' WHEN spec_id IS NULL THEN 'not_requested'
            WHEN text_differs OR len(stages_differ) > 0 THEN 'differs' ELSE 'matches' END AS status,
       CASE WHEN spec_id IS NOT NULL AND pipeline_id IS NOT NULL THEN text_differs END AS description_differs,
       CASE WHEN spec_id IS NOT NULL AND pipeline_id IS NOT NULL THEN CAST(stages_differ AS INTEGER[]) END AS differing_stages
FROM paired
