"""Audits and data-quality reports on the raw datasets. None of them changes or removes a row."""
