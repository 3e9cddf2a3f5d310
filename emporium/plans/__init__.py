"""Table builders, checks, questions and loads of the warehouse."""
