"""DataFrame-to-DataFrame steps of the reports: cleaning, totals, joins, batching, nested replies, ordering."""
