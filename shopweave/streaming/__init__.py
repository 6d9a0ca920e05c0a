"""Structured Streaming versions of the batch jobs, built from the same transformations.

Data can arrive months late and must still be processed, so no stream uses a watermark. State
therefore grows with the number of distinct keys and is kept in RocksDB rather than on the heap.
"""
