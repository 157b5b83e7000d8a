"""End-to-end jobs: each reads its tables from a data directory, applies operators and writes its outputs."""
