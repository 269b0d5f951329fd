-- needs: spec_stages
SELECT spec_id, stage_name, CAST(count(*) AS INTEGER) AS occurrences
FROM spec_stages WHERE stage_name IS NOT NULL
GROUP BY spec_id, stage_name HAVING count(*) >= 2
