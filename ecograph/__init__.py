"""ecograph: an environmental-news knowledge graph built as Spark jobs.

News index records are selected by date, region and theme; logged language-model
replies are parsed into subject-relationship-object triples; each triple is
grounded to a place and enriched with vegetation productivity, nearby species
richness and dominant land cover through distributed spatial and as-of joins.
The graph is embedded incrementally and answers filter, aggregate, similarity
and hybrid queries.
"""

__version__ = "0.1.0"
