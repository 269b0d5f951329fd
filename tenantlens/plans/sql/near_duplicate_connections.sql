-- needs: connections
WITH conns AS (
  SELECT connection_id, connection_type, connectivity_type, gateway_id, connection_path,
         regexp_replace(
           regexp_replace(
             regexp_replace(
               regexp_replace(
                 regexp_replace(lower(trim(connection_path)), '\s+', ' ', 'g'),
                 '\\', '/', 'g'),
               '^(https://[^/:]+):443(/|$)', '\1\2'),
             '^(http://[^/:]+):80(/|$)', '\1\2'),
           '/+$', '') AS path_key
  FROM connections WHERE connection_path IS NOT NULL
),
groups AS (
  SELECT connection_type, connectivity_type, gateway_id, path_key,
         count(DISTINCT connection_id) AS group_connections, count(DISTINCT connection_path) AS n_spellings
  FROM conns GROUP BY ALL
  HAVING count(DISTINCT connection_id) >= 2 AND count(DISTINCT connection_path) >= 2
),
spellings AS (
  SELECT connection_type, connectivity_type, gateway_id, path_key, connection_path,
         count(DISTINCT connection_id) AS n_connections
  FROM conns GROUP BY ALL
)
SELECT s.connection_type, s.connectivity_type, s.gateway_id, s.path_key, s.connection_path,
       s.n_connections, g.group_connections, g.n_spellings
FROM spellings s JOIN groups g
  ON s.connection_type IS NOT DISTINCT FROM g.connection_type
 AND s.connectivity_type IS NOT DISTINCT FROM g.connectivity_type
 AND s.gateway_id IS NOT DISTINCT FROM g.gateway_id
 AND s.path_key IS NOT DISTINCT FROM g.path_key
