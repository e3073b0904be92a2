"""Marketplace pipelines: CSV extracts, dimensions, facts, customer history and sales marts."""
