"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job is a class that owns one output folder, including its checkpoints. ``start`` runs it on a
streaming DataFrame, and restarting it on the same folder resumes without losing or duplicating
rows. No watermarks are used: readings can arrive months late and must still be included, so state is
kept per calendar period and never per row.
"""
