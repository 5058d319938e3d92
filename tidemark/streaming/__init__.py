"""Structured Streaming jobs over the change topic.

Each job owns its checkpoint, so the lake ingest, the alert stream and the
other consumers keep independent positions and resume where they stopped.
``available_now=True`` runs a bounded job that stops once the input is drained.
"""
