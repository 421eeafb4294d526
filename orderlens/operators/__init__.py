"""DataFrame operators: cleaning, star building, checks, summaries, reports and analyses."""
