-- uses: alert_history
SELECT * FROM alert_history WHERE alert = 'ClickHouseFailedQueries'
