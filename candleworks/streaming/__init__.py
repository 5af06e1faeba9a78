"""Incremental jobs on Structured Streaming.

Streams keep their progress in a checkpoint under the shared folder and
write their results to append-only change logs: each micro-batch appends
the current value of every key it touched, tagged with its batch id, and
readers take the latest value per key.  A restarted query replays at most
the unfinished batch, whose rows are identical to the first attempt's, so
nothing is lost or counted twice and nothing needs to be deleted.
"""
