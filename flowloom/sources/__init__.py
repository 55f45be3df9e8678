"""Readers and writers for input tables, daily files, feed files and output stores."""
