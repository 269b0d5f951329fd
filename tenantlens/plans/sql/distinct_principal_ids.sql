-- needs: inventory
SELECT DISTINCT principal_id FROM inventory
