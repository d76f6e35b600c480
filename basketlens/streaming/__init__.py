"""Structured Streaming jobs: landing the transaction topic and online scoring."""
