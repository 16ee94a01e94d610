"""Schema-generic relational operators used by the warehouse jobs."""
