"""Readers and writers for input tables, directory trees, ZIP archives, baseline text files and job output."""
