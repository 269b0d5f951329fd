-- needs: connections, assignments
WITH counts AS (
  SELECT connection_id, count(DISTINCT principal_id) AS n_principals,
         count(DISTINCT principal_id) FILTER (WHERE role = 'Owner') AS n_owners
  FROM assignments WHERE principal_id IS NOT NULL GROUP BY connection_id
)
SELECT c.connection_id, c.connection_name, c.connection_type, c.connectivity_type,
       list_filter([CASE WHEN connection_encryption IS DISTINCT FROM 'Encrypted' THEN 'not_encrypted' END,
                    CASE WHEN credential_type = 'Anonymous' THEN 'anonymous_credentials' END,
                    CASE WHEN skip_test_connection THEN 'test_skipped' END], lambda x: x IS NOT NULL) AS reasons,
       coalesce(n.n_principals, 0) AS n_principals, coalesce(n.n_owners, 0) AS n_owners
FROM connections c LEFT JOIN counts n ON c.connection_id = n.connection_id
WHERE connection_encryption IS DISTINCT FROM 'Encrypted' OR credential_type = 'Anonymous'
   OR coalesce(skip_test_connection, false)
