"""Stored tables and reports that are published once and then kept up to date."""
