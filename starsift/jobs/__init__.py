"""Cleaning and reporting batch jobs that read raw JSON Lines and write JSON Lines."""
