"""Data-quality audits for feeds, loads and dimensions."""
