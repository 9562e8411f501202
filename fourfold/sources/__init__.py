"""Readers, writers and reproducible data generators."""
