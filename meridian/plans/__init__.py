"""Domain jobs: warehouse load and analytics, retail reports, customers, marketing, catalogue,
trips, data quality, telemetry, source payloads, and migration and layout."""
