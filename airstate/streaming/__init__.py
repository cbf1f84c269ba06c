"""Structured Streaming jobs over the landing zone.

Each job reads landing files as a file stream (``maxFilesPerTrigger`` bounds
a micro-batch), checkpoints its progress and writes through an idempotent
sink, so a job stopped at any point resumes from its checkpoint with no file
lost or applied twice.
"""
