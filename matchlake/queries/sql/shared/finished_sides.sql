-- uses: sides
SELECT * FROM sides WHERE status = 'FINISHED'
