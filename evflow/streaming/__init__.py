"""Structured Streaming forms of the jobs: table streams, watermarked
window aggregates and rankings, upserting and buffered sinks."""
