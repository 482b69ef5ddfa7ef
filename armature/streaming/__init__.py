"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint below a warehouse folder and
is restartable: a stopped query started again with the same checkpoint
resumes after the last committed micro-batch. The jobs run with
``availableNow`` triggers (process what has arrived, then stop), which suits
scheduled runs; any other trigger works the same way.
"""
