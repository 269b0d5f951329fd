-- needs: flat
SELECT * FROM flat
