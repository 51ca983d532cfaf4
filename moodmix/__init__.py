"""Spark jobs for generating weather-driven playlists."""

__version__ = "0.1.0"
