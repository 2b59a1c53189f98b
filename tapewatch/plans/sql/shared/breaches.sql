-- The stream's orders that alert by log time.
-- uses: frames
SELECT * FROM frames WHERE basis = 'stream' AND gross_notional > 1000000000
