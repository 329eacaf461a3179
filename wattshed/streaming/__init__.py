"""Structured Streaming jobs. Each job checkpoints to the table store and resumes from there on restart."""
