"""Pipelines that build dependent tables: the three warehouses and the league flow."""
