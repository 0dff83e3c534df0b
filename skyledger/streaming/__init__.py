"""Streaming jobs that update tables incrementally as deliveries arrive.

Deliveries can arrive days late and be replayed weeks later, so any watermark would drop rows. State is
therefore kept in the target tables: each micro-batch is aggregated and merged into the date partitions it
affects. The merges are order-independent, so the results don't depend on arrival order.
"""
