-- uses: tickers
SELECT line_no, symbol, count(*) OVER () AS symbol_count FROM tickers
