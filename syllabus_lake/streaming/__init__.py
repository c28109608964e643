"""Continuously maintained tables fed by Structured Streaming.

Both streams merge each micro-batch into a Parquet table partitioned by a hash
bucket of the key.  A batch lands its rows, then recomputes only the buckets
it touched from everything landed so far and replaces those partitions
(dynamic partition overwrite).  Recomputing from the landed rows makes a
replayed batch harmless, so a restart from the checkpoint neither loses nor
duplicates rows, and late rows of any delay are simply placed by their time.
"""
