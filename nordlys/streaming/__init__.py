"""Structured Streaming versions of the match and word jobs.

Every query reads its input folder as a file stream under a declared schema, keeps its
progress and state in a checkpoint folder, and writes to a durable sink. Re-running a
micro-batch after a failure rewrites exactly the same rows, so results are exactly-once.
"""
