"""Shared infrastructure for streaming jobs: runs and checkpoints, batch buffering, sinks and replay."""
