SELECT DISTINCT * FROM past_postings
