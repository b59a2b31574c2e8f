"""Structured Streaming jobs: continuous scoring, dead letters, velocity and monitoring."""
