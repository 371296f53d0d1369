"""Structured Streaming jobs: upserting manifests, ingesting and monitoring scoring logs and
training logs, and encoding arriving texts."""
