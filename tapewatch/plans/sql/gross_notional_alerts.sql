-- uses: alert_table
SELECT * EXCLUDE (basis) FROM alert_table WHERE basis = 'stream'
