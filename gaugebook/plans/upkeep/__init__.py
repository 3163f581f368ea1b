"""Maintenance jobs that update stored tables with new downloads and corrections."""
