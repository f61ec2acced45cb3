"""End-to-end jobs that read input tables, apply operators and commit to an output directory."""
