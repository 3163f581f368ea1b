"""Modeling jobs: similarity search, climate clustering, estimation and homogenization."""
