"""Shared test utilities: datasets, row comparison and simple, unoptimized reference implementations of the jobs."""
