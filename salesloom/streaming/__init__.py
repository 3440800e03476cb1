"""Order topic: decoding, typing, enrichment and Structured Streaming jobs."""
