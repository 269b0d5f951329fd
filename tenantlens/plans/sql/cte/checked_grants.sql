SELECT grant_id, pipeline_id, payload, submitted_at, error_rule, error_rule IS NULL AS is_valid,
       CASE WHEN error_rule IS NULL THEN json_extract_string(doc, '$.principal.id') END AS principal_id,
       CASE WHEN error_rule IS NULL THEN json_extract_string(doc, '$.principal.type') END AS principal_type
FROM (
  SELECT *,
    CASE
      WHEN doc IS NULL THEN 'R0'
      WHEN json_type(doc) <> 'OBJECT' THEN 'R1'
      WHEN json_type(doc, '$.principal') IS NULL THEN 'R2'
      WHEN json_type(doc, '$.principal') <> 'OBJECT' THEN 'R3'
      WHEN json_type(doc, '$.principal.id') IS NULL THEN 'R4'
      WHEN json_type(doc, '$.principal.id') <> 'VARCHAR' THEN 'R5'
      WHEN json_type(doc, '$.principal.type') IS NULL THEN 'R6'
      WHEN json_type(doc, '$.principal.type') <> 'VARCHAR' THEN 'R7'
      WHEN json_extract_string(doc, '$.principal.type') NOT IN ('User', 'Group', 'ServicePrincipal') THEN 'R8'
      WHEN json_type(doc, '$.role') IS NULL THEN 'R9'
      WHEN json_type(doc, '$.role') <> 'VARCHAR' THEN 'R10'
      WHEN json_extract_string(doc, '$.role') <> 'Admin' THEN 'R11'
    END AS error_rule
  FROM (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS doc
        FROM grant_requests) g
) v
