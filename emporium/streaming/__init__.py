"""Streaming ingestion of export files with Structured Streaming."""
