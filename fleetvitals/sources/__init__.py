"""Readers for the landing folder and its file formats, and the output store for results."""
