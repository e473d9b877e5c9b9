-- uses: monthly_returns, index_monthly_returns
-- Each flagship monthly return beside the ^NBXC index's monthly return for the same month.
SELECT m.symbol, m.bar_date, m.return_pct, i.index_code, i.close AS index_close, i.return_pct AS index_return_pct
FROM monthly_returns m
LEFT JOIN (SELECT * FROM index_monthly_returns WHERE index_code = '^NBXC') i ON i.bar_date = m.bar_date
