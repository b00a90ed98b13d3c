"""Batch jobs over a warehouse directory, and resumable pipelines that orchestrate them."""
