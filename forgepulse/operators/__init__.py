"""Reusable DataFrame transformations shared by loads, reports and streaming jobs."""
