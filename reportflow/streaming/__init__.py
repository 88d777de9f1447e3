"""Incremental jobs built on Structured Streaming.

Each run processes the data added since the last run with the same ``output_dir``, updates a stored table
after every micro-batch, and stops. No job uses a watermark, so late data is never dropped. Writes are
idempotent: replaying a batch after a crash leaves the table unchanged.
"""
