"""The daily jobs fed continuously from a landing folder with Structured Streaming."""
