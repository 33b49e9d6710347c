"""Drop-folder scoring with Structured Streaming."""
