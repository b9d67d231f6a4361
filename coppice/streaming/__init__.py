"""Streaming tables that are updated incrementally as the new wave's field files arrive."""
