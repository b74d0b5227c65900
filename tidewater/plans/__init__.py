"""Whole jobs: each function takes a session and the folder holding the lake's input tables."""
