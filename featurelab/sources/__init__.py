"""Readers, declared schemas, data-set specs and sinks."""
