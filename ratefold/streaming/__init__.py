"""Structured Streaming versions of the loads and monitors.

Each stream keeps its progress in a checkpoint folder, so a stopped and
restarted query resumes where it left off; outputs are written so that a
micro-batch replayed after a failure changes nothing.
"""
