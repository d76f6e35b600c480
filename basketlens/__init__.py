"""basketlens: retail transaction analytics on Spark.

Ingests invoice lines from workbooks, message topics or landed JSON batches,
cleans and standardises them, trains k-means models on nested slices of the
landed history, and scores purchases (batch or streaming) with clusters,
product recommendations, customer segments and lifetime-value estimates.

Sub-packages:
    functions  -- Column expressions: rule tables, rounding, numeric parsing.
    sources    -- readers and writers: landed batches, messages, workbooks, model store.
    operators  -- DataFrame -> DataFrame transforms: cleaning, features, clustering, scoring.
    streaming  -- Structured Streaming jobs: landing and online scoring.
    plans      -- whole jobs over a folder of tables, one function per report.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
