"""ladderlake: ranked-ladder and match data pipelines on Spark DataFrames.

Sub-packages:
    functions  column expressions (time, measures, keys, JSON)
    operators  reusable DataFrame operators (latest-wins, most-frequent, lookups, paging)
    sources    reading documents and tables, partitioned writes, the document store
    plans      the marts and the ingestion jobs
    streaming  incremental versions of the loads and marts
"""

__version__ = "0.1.0"
