-- needs: connections
SELECT 'detail' AS level, connection_type, credential_type, connection_encryption, privacy_level,
       count(DISTINCT connection_id) AS n_connections
FROM connections GROUP BY connection_type, credential_type, connection_encryption, privacy_level
UNION ALL
SELECT 'type', connection_type, NULL, NULL, NULL, count(DISTINCT connection_id)
FROM connections GROUP BY connection_type
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, count(DISTINCT connection_id) FROM connections
