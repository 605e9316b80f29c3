"""Readers and writers: log archives, cubes, reports, stored tables and scratch space."""
