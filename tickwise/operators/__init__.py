"""DataFrame-to-DataFrame operators: message ingest, CSV reading, windows, summaries, text."""
