"""Relational building blocks of the loads: keys, dimensions, ids, checks and writes."""
