"""Column functions: term parsing and rendering, IRI rewriting, JSON fields."""
