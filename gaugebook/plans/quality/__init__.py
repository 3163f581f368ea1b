"""Cleaning and auditing of stored observations."""
