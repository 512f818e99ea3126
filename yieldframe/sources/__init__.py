"""Readers, parsers and writers for raw climate text, survey JSON, panel CSV and stored tables."""
