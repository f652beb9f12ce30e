"""DataFrame operators: entries, candidates, scoring, reports, crawl audits and merges."""
