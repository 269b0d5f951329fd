-- needs: principals
SELECT * FROM principals
