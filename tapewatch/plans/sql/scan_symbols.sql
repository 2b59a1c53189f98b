-- uses: tickers
SELECT line_no, symbol FROM tickers
