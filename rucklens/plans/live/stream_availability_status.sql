-- uses: availability_status
SELECT * FROM availability_status
