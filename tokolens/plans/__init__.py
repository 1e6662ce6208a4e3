"""The composed directory job, its stored stage tables and the named query entry points."""
