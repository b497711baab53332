"""triplewise: batch RDF enrichment on Spark DataFrames.

Loads N-Triples and Turtle dumps into a flat triple table, finds the right
files through versioned releases and VoID manifests, selects the compounds of
interest with triple patterns and semi-joins, classifies their InChIKeys with a
retrying web-service lookup, and publishes the results as RDF graphs with a
provenance summary.
"""

__version__ = "0.1.0"
