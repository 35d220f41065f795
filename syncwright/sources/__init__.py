"""Readers with declared schemas, the payload body decoder, and sinks that
write new snapshots and derived tables."""
