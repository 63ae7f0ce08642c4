"""Page-view jobs: cleaning, counting, data quality audits, and traffic and visit reports."""
