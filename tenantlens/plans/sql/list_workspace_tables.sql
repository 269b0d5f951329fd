SELECT table_name FROM (VALUES ('connections'), ('principals'), ('connections_principals_view')) t(table_name)
