-- uses: possession_summary
SELECT * FROM possession_summary
