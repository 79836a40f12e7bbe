-- uses: host_scorecard
SELECT * FROM host_scorecard
