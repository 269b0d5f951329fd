-- needs: bound
SELECT * FROM bound
