"""Ingestion of station text into typed records, rejected lines and load status."""
