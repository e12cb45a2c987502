-- uses: scrape_ingest
SELECT * FROM scrape_ingest
