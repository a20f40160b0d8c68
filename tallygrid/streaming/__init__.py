"""Structured Streaming jobs that update their results incrementally as input arrives.

Late data is never dropped, so none of the jobs uses a watermark: the final result is independent of
arrival order and batch boundaries.
"""
