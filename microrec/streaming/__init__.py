"""Incremental versions of the ingest, counting, scoring and inference jobs.

Each job is a Structured Streaming query over a landing folder of files.  Outputs
are written per micro-batch into ``<table>/batch_id=<n>`` with overwrite, so a
batch that is re-run after a restart replaces its own output instead of adding
to it; the streaming checkpoint records which source files each batch covered.
Together this gives exactly-once results across stops and restarts.
"""
