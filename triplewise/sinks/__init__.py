"""Sinks: N-Triples, Turtle and text writers, provenance."""
