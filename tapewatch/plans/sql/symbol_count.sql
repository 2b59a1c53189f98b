-- uses: tickers
SELECT count(*) AS symbol_count FROM tickers
