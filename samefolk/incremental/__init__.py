"""Incrementally maintained tables. Each run recomputes only the results affected by changed inputs."""
