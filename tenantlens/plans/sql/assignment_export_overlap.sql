-- needs: flat, paged
WITH f AS (SELECT connection_id, count(*) AS n_flat FROM flat GROUP BY 1),
     p AS (SELECT connection_id, count(*) AS n_paged FROM paged GROUP BY 1),
     fi AS (SELECT DISTINCT connection_id, connection_role_assignment_id FROM flat
            WHERE connection_role_assignment_id IS NOT NULL),
     pi AS (SELECT DISTINCT connection_id, connection_role_assignment_id FROM paged
            WHERE connection_role_assignment_id IS NOT NULL)
SELECT f.connection_id, f.n_flat, p.n_paged,
       (SELECT count(*) FROM fi WHERE fi.connection_id = f.connection_id
          AND NOT EXISTS (SELECT 1 FROM pi WHERE pi.connection_id = fi.connection_id
                          AND pi.connection_role_assignment_id = fi.connection_role_assignment_id)) AS n_only_flat,
       (SELECT count(*) FROM pi WHERE pi.connection_id = f.connection_id
          AND NOT EXISTS (SELECT 1 FROM fi WHERE fi.connection_id = pi.connection_id
                          AND fi.connection_role_assignment_id = pi.connection_role_assignment_id)) AS n_only_paged
FROM f JOIN p ON f.connection_id = p.connection_id
