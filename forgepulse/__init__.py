"""Spark jobs that load and analyse the public event log of a code-hosting site."""
