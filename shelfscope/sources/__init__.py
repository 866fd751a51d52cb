"""Readers and writers for dump files, the warehouse folder and scratch tables."""
