"""Incremental jobs built on Structured Streaming.

Each job streams an input table's files, applies every micro-batch exactly once, and returns its target table.
Rerunning a job with the same `warehouse` resumes from its checkpoint. By default a job processes the available data
and returns; pass a `Pace` to keep it running or to limit the micro-batch size.
"""
