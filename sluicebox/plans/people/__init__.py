"""Staff data validation, enrichment (bands and city), summaries, exports and anomaly detection."""
