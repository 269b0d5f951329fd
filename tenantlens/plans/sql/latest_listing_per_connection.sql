-- needs: connections
SELECT * FROM connections
