"""Restartable jobs that chain sources, operators and stores."""
