"""Structured Streaming jobs over file sources.

Rows can arrive years late and duplicates arbitrarily far apart, so no job uses a watermark: the
final result is independent of arrival order, batching and lateness. On restart, each job resumes
from its folder without losing or duplicating rows.
"""
