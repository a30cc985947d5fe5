"""End-to-end jobs: feature tables, training, scoring, publishing and refresh."""
