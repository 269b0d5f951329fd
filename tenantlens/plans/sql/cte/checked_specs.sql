-- needs: spec_stages
SELECT spec_id, submitted_by, payload, submitted_at, error_rule, error_rule IS NULL AS is_valid,
       CASE WHEN error_rule IN ('P9', 'P10', 'P11', 'P12', 'P13', 'P14', 'P15')
            THEN CAST(bad_stage AS INTEGER) END AS error_stage
FROM (
  SELECT r.*, s.bad_stage,
    CASE
      WHEN r.doc IS NULL THEN 'P0'
      WHEN json_type(r.doc) <> 'OBJECT' THEN 'P1'
      WHEN json_type(r.doc, '$.displayName') IS NULL THEN 'P2'
      WHEN json_type(r.doc, '$.description') IS NULL THEN 'P3'
      WHEN json_type(r.doc, '$.stages') IS NULL THEN 'P4'
      WHEN json_type(r.doc, '$.displayName') <> 'VARCHAR' THEN 'P5'
      WHEN json_type(r.doc, '$.description') <> 'VARCHAR' THEN 'P6'
      WHEN json_type(r.doc, '$.stages') <> 'ARRAY' THEN 'P7'
      WHEN json_array_length(r.doc, '$.stages') = 0 THEN 'P8'
      WHEN s.bad_rule IS NOT NULL THEN s.bad_rule
      WHEN s.n_names <> s.n_distinct_names THEN 'P16'
    END AS error_rule
  FROM (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS doc
        FROM pipeline_requests) r
  LEFT JOIN (
    SELECT spec_id,
           arg_min(rule, idx) FILTER (WHERE rule IS NOT NULL) AS bad_rule,
           min(idx) FILTER (WHERE rule IS NOT NULL) AS bad_stage,
           count(*) AS n_names,
           count(DISTINCT stage_name) AS n_distinct_names
    FROM spec_stages
    GROUP BY spec_id
  ) s ON r.spec_id = s.spec_id
) v
