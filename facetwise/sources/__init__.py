"""Readers and writers of the warehouse's inputs and stored tables."""
