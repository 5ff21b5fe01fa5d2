"""Data-quality audits for pending loads and the stored history."""
