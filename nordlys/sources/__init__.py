"""Readers for the input tables and the versioned table writer."""
