-- needs: flat, paged
SELECT DISTINCT connection_id, connection_role_assignment_id, principal_id, principal_type, role
FROM (SELECT connection_id, connection_role_assignment_id, principal_id, principal_type, role FROM flat
      UNION ALL
      SELECT connection_id, connection_role_assignment_id, principal_id, principal_type, role FROM paged) u
