-- needs: assignments
SELECT * FROM assignments a
WHERE NOT EXISTS (SELECT 1 FROM connection_listing l WHERE l.connection_id = a.connection_id)
