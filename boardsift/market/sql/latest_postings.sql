-- uses: described_records
SELECT * FROM described_records
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY run_date DESC, keyword DESC, first_seen DESC) = 1
