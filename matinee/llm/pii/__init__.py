"""PII detection and redaction, using fixed rules for unambiguous cases and boosted trees for ambiguous ones."""
