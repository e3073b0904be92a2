"""Batch and streaming analytics for shop events, marketplace extracts, league feeds and text corpora."""

__version__ = "0.2.0"
