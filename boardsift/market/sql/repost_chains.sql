-- uses: described_records
WITH RECURSIVE shown AS (
    SELECT DISTINCT job_id, dense_rank() OVER (ORDER BY advertisement) AS ad FROM described_records
), links AS (
    SELECT DISTINCT a.ad, b.ad AS other FROM shown AS a JOIN shown AS b USING (job_id)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.ad, links.other FROM reach JOIN links ON links.ad = reach.other
), members AS (
    SELECT job_id, min(other) AS chain FROM shown JOIN reach USING (ad) GROUP BY job_id
), chains AS (
    SELECT
        chain, first(job_id ORDER BY run_date, job_id) AS chain_id, count(DISTINCT job_id) AS chain_size,
        min(run_date) AS chain_first_date, max(run_date) AS chain_last_date
    FROM members JOIN described_records USING (job_id)
    GROUP BY chain
)
SELECT * EXCLUDE (chain) FROM members JOIN chains USING (chain)
