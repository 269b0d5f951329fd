SELECT spec_id, idx,
  CASE
    WHEN st IS NULL OR json_type(st) <> 'OBJECT' THEN 'P9'
    WHEN json_type(st, '$.displayName') IS NULL THEN 'P10'
    WHEN json_type(st, '$.description') IS NULL THEN 'P11'
    WHEN json_type(st, '$.isPublic') IS NULL THEN 'P12'
    WHEN json_type(st, '$.displayName') <> 'VARCHAR' THEN 'P13'
    WHEN json_type(st, '$.description') <> 'VARCHAR' THEN 'P14'
    WHEN json_type(st, '$.isPublic') <> 'BOOLEAN' THEN 'P15'
  END AS rule,
  CASE WHEN json_type(st) = 'OBJECT' AND json_type(st, '$.displayName') = 'VARCHAR'
       THEN json_extract_string(st, '$.displayName') END AS stage_name
FROM (
  SELECT spec_id, unnest(stages) AS st, generate_subscripts(stages, 1) - 1 AS idx
  FROM (SELECT spec_id, CAST(json_extract(payload, '$.stages') AS JSON[]) AS stages
        FROM pipeline_requests
        WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
          AND json_type(payload, '$.stages') = 'ARRAY') a
) s
