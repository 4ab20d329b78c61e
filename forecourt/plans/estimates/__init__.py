"""Approximate queries that use sketches and samples where an exact result would shuffle every sale line."""
