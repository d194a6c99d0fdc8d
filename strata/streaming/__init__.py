"""Structured Streaming jobs with sinks that stay exact across restarts and replays."""
