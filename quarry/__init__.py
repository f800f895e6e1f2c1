"""quarry: batch and streaming analytics on Spark DataFrames.

The package turns raw inputs (text books, tab-separated purchase lines, staff
files, airline on-time records, JSON film documents, hotel bookings, a sparse
wide-column sales table and a text topic) into typed tables and analyses.

Layout:

* ``quarry.sources``   readers and writers for text, delimited and JSON files
* ``quarry.functions`` column expressions (tokenizers, strict number parsing, ...)
* ``quarry.operators`` reusable DataFrame compositions (top-k, cells, warehouse
  tables, breadth-first search)
* ``quarry.plans``     the analyses, one module per domain
* ``quarry.streaming`` Structured Streaming publish, consume and word count
"""

__version__ = "0.1.0"
