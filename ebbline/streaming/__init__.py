"""Structured Streaming jobs for scoring, monitoring and tracking. All resume from checkpoints on restart."""
