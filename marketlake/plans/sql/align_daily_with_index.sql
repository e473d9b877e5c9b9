-- uses: daily_returns, stream_index_returns
-- Each stock's daily return beside the benchmark's return of the same date.
SELECT d.symbol, d.bar_date, d.return_pct, i.index_code, i.close AS index_close, i.return_pct AS index_return_pct
FROM daily_returns d LEFT JOIN stream_index_returns i ON i.bar_date = d.bar_date AND i.index_code = '^NBXC'
