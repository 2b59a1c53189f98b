-- The listed tickers, repeats kept.
SELECT line_no, split_part(csv_line, ',', 1) AS symbol, csv_line
FROM symbol_lines WHERE symbol NOT IN ('', 'Symbol')
