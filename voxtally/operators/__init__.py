"""DataFrame-to-DataFrame operators: enrichment, trends, anomalies, tagging, quality, report."""
