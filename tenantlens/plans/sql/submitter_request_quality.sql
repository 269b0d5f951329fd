-- needs: checked_specs
SELECT submitted_by, count(*) AS n_requests,
       CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS n_invalid,
       max(submitted_at) AS last_submitted_at
FROM checked_specs GROUP BY submitted_by
