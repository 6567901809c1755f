"""Readers for the raw tables, product feed files, the keyed log and the lake."""
