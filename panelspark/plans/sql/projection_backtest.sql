-- uses: backtest
SELECT * FROM backtest
