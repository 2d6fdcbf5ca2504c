"""Structured Streaming jobs: continuous ingest of credit exports and IDX files, running
quality figures of model runs, daily prediction volume, and the upsert of distinct wine samples.

Every job keeps its progress in a checkpoint folder, so a stopped stream restarts where it left
off without losing or repeating input. Sinks are either Spark's exactly-once file sink or
``foreachBatch`` writes keyed by batch id, which a replayed batch overwrites rather than repeats.
"""
