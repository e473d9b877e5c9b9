-- uses: active_quotes, monthly_returns
-- Each universe quote with its monthly return history.
SELECT q.symbol, q.short_name, q.market_cap, m.bar_date, m.close, m.return_pct
FROM active_quotes q LEFT JOIN monthly_returns m ON m.symbol = q.symbol
