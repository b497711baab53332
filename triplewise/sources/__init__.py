"""Sources: line tables, N-Triples and Turtle scanners, release catalog, manifest."""
