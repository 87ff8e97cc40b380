"""Structured Streaming jobs: event ingest, word counts and running totals.

Every job is ``readStream`` -> ``foreachBatch`` calling the same batch operators as the
batch jobs, with a checkpoint so a restart neither skips nor repeats a batch. A logical
batch is an arrival-time interval (``arrival_interval``), which micro-batches may cut anywhere:
each stores its part of an interval, and readers put the parts together.
"""
