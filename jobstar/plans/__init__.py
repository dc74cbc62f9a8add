"""End-to-end jobs: provider mappings, loads, exports and analytics over the star."""
