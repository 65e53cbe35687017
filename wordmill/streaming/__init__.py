"""Structured Streaming jobs over the line feed.

The feed arrives as Parquet files in a landing folder, oldest first; each
trigger reads the next file(s).  A file holds whole arrival batches, so a
micro-batch covers one or more consecutive ``batch_id`` values and later
micro-batches never hold earlier arrivals.

What has been seen so far lives in the tables that each epoch adds to, and every
sink is idempotent per epoch, so a job stopped at any point and restarted from its
checkpoint neither loses nor repeats rows.
"""
