"""Readers for the platform's inputs: raw table folders, CSV text lines and topic records."""
