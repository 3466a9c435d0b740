"""larder: food-product catalogue analytics on Apache Spark.

The package turns landed product documents (search-API pages, JSON-line change
feeds, nested catalogue exports) into keyed bronze, silver and gold tables,
and offers nutrition and brand reports, data-quality checks, table profiling
and product similarity search. Every operator is a function from DataFrames
to DataFrames; jobs that write tables take their locations as arguments.
"""

__version__ = "0.1.0"
