"""Streaming jobs that update tables incrementally as files arrive.

Each call processes the files not yet consumed for its ``output_dir`` and returns the updated
table. ``files_per_batch`` limits the micro-batch size. Late rows are never dropped, and a job can
be restarted after a failure at any point without data loss or duplicates.
"""
