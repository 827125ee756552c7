"""Readers and writers for landed files, the lake's tables and the catalog."""
