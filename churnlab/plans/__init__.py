"""End-to-end jobs built from the operators: train, tune, score, ingest and profile."""
