"""Structured Streaming versions of the payload classification and the
lenient sync, restartable from their checkpoints."""
