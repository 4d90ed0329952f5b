"""Structured Streaming jobs that keep balances and reports current as rows arrive.

Sources are folders (or glob patterns) of Parquet files read with the declared schema. Every
stateful job checkpoints its offsets and state; sinks write each micro-batch to its own
``batch=<id>`` folder, overwriting on replay, so a restarted or re-executed batch changes
nothing. The current state is the latest written version of each key (compaction on read).
"""
