"""Structured Streaming jobs.

Posts can arrive days late and be redelivered for days, so no job uses a watermark to drop late rows. State is stored
either in RocksDB or in tables partitioned by post time, from which a batch reads only the affected partitions.
Results are keyed tables, to which a batch writes only changed rows. Every job can safely replay its last batch.
"""
