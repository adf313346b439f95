"""Structured Streaming versions of the loads and the keyed merge they write through."""
