"""Batch jobs.

Each module defines the job's steps as DataFrame transformations, shared with the streaming jobs, and a ``run_...``
entry point that takes the input table locations and an output directory.
"""
