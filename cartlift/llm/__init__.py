"""Preparation of training text: formatting, filtering, deduplication, mixing, sharding."""
