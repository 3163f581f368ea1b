"""The thirteen standard reports on coverage and extremes, plus related reports."""
