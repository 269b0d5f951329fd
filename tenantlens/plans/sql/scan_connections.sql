SELECT connection_id, connection_name, gateway_id, connectivity_type, connection_path, connection_type,
       privacy_level, credential_type, single_sign_on_type, connection_encryption, skip_test_connection,
       listed_at
FROM connection_listing
