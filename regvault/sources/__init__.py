"""Readers and writers: input tables, deliveries, archives, data files and store documents."""
