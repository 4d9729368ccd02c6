"""Structured Streaming jobs over store change events and newly listed objects."""
