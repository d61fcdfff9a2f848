-- uses: shortage_mart
SELECT * FROM shortage_mart
