-- needs: connections, assignments
SELECT c.connection_id, c.connection_name, c.gateway_id, c.connectivity_type, c.connection_path,
       c.connection_type, c.privacy_level, c.credential_type, c.single_sign_on_type,
       c.connection_encryption, c.skip_test_connection,
       a.connection_role_assignment_id, a.principal_id, a.principal_type, a.role,
       a.connection_id IS NOT NULL AS assigned
FROM connections c
LEFT JOIN assignments a ON c.connection_id = a.connection_id
