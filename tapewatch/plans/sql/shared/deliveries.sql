-- Every row that the stream delivered.
-- uses: decoded
SELECT * FROM decoded WHERE origin = 'stream'
