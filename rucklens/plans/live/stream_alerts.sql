-- uses: alert_history
SELECT * FROM alert_history
