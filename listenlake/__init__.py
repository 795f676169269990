"""Listenlake: a warehouse for podcast listening events, built on Apache Spark."""

__version__ = "0.1.0"
