"""Readers with explicit schemas, and decoders that normalize each input format."""
