"""Structured Streaming jobs: the continuous versions of ingestion, counts, state and attribution.

Every job reads its inputs with a file stream source under a declared schema, keeps a
checkpoint, and writes through a sink that tolerates a micro-batch being replayed after a
failure (file sink logs, overwrites keyed by batch id), so a restarted job neither loses
nor double-counts rows.
"""
