"""Distributed building blocks: catalog enrichment, positions, loaders, decoding."""
