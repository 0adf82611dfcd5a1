"""Structured Streaming jobs. Each ``start_*`` function returns a running ``StreamingQuery``; the caller picks
the trigger (``availableNow`` for catch-up runs, a processing-time interval for continuous service)."""
