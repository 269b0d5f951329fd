SELECT connection_id, count(*) AS n_rows,
       count(DISTINCT (connection_id, connection_name, gateway_id, connectivity_type, connection_path,
                       connection_type, privacy_level, credential_type, single_sign_on_type,
                       connection_encryption, skip_test_connection, listed_at)) AS n_distinct_rows,
       min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at
FROM connection_listing GROUP BY connection_id HAVING count(*) >= 2
