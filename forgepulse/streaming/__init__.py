"""Structured Streaming jobs whose output is independent of batch boundaries and restarts.

Archive events can arrive days late or with outlier timestamps, so no job uses a watermark. Jobs
whose state would be as large as their output merge into the output table instead of duplicating
it in state. The others keep their state on disk.
"""
