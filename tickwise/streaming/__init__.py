"""Structured Streaming jobs: ingest with quarantine, moving statistics, screens, word counts."""
