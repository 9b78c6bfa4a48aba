"""Batch jobs that write their results to storage.

Jobs never overwrite or delete data. The output path must not already exist, unless the job stores
versioned history there and resumes from it.
"""
