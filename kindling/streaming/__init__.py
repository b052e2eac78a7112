"""Continuous ingestion of export files with Structured Streaming."""

from kindling.streaming.export_stream import start_export_ingest

__all__ = ["start_export_ingest"]
