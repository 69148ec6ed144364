"""Structured Streaming jobs.

Each run processes the files that have arrived since the previous run and then terminates, so a job
can be scheduled at any interval. Progress and state are checkpointed in the job's `output_dir`;
an interrupted run resumes from the checkpoint without data loss or duplicates.
"""
