-- needs: paged
SELECT * FROM paged
