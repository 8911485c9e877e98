"""Structured Streaming jobs that resume from their last checkpoint.

Events have no event time and files can arrive days late, so no job sets a watermark. Late data is
never dropped, and results do not depend on arrival order, batch sizes or restarts.
"""
