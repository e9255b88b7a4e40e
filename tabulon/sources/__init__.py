"""Readers, writers, format conversion and working folders."""
