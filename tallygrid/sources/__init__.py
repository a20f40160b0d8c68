"""Readers and writers for text and block formats, and a quarantine for malformed input."""
