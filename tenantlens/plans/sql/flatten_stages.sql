-- needs: created_stages
SELECT * FROM created_stages
