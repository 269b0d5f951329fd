-- needs: inventory
SELECT * EXCLUDE (assigned) FROM inventory
