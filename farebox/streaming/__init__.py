"""Event streams: message topics, decoding, copies, tumbling and session
windows with watermarks, idempotent sinks, publishing and late-event reports.

Every windowed job is written once against a DataFrame; run over a
streaming source it is a Structured Streaming query, run over a table it is
its exact batch twin.
"""
