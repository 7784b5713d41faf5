"""Structured Streaming versions of staging, ingestion and the reports, with
sinks that can be read back as whole tables."""
