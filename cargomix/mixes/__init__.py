"""Nearest-neighbour search and clustering of routes by product mix."""
