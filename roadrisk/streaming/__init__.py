"""Tables updated incrementally from batch deliveries or Structured Streaming."""
