"""Structured Streaming jobs: per-batch metrics with exactly-once sinks, stateful totals,
deduplication, watermarked windows and mergeable reach sketches."""
