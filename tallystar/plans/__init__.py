"""Batch jobs that read input directories, orchestrate the pipeline steps and write the results."""
