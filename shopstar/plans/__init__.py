"""Warehouse builds, reports and analytics, as DataFrame-in, DataFrame-out functions."""
