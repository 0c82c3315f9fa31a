-- Ticker symbol and asset class of every listed file.
SELECT file_path, symbol, security_name FROM ({{file_layout}})
