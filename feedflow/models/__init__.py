"""Models trained on a feed's history.

They are built from counts, which Spark aggregates exactly, so training is deterministic
regardless of how the input is partitioned.
"""
