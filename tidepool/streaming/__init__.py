"""Structured Streaming forms of the jobs: each writes through a checkpoint so a restart resumes."""
