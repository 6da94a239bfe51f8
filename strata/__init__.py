"""strata: layered (bronze / silver / gold) batch analytics for an online shop, on Spark.

The library lands raw order CSV files and event JSON files with lineage, cleans and
deduplicates them into keyed silver tables, builds gold marts, guards every layer with
data-quality checks, and runs the housekeeping jobs (compaction, clustering, history
retention) around them. Every operator is a function from DataFrames to a lazy
DataFrame built from Spark's public DataFrame API; only sinks and gates run actions.

Subpackages:
    functions  - column expressions (parsing, trimming, money, UTC calendar)
    operators  - DataFrame -> DataFrame building blocks (cleaning, dedup, upsert, marts,
                 checks, sessions, layout)
    sources    - readers and writers (tables, CSV/JSON landing, JDBC, source specs)
    plans      - composed jobs and reports over a folder of tables
    streaming  - Structured Streaming versions of landing, upsert and event counts
"""
