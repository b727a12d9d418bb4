"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run and returns its updated output, or keeps running
if a trigger ``interval`` is set. Checkpoints are stored under the output directory and every sink tolerates
micro-batch replay, so a job can be safely stopped at any time.
"""
