"""tallyhouse: a layered sales warehouse built from Spark DataFrame jobs.

Sources (purchases feed, shoppers, sellers, products, catalogue extracts and a
discount lookup) are staged, joined into a denormalised purchase fact, loaded
incrementally with keyed upserts, priced with optional discounts, versioned as
type-2 history, summarised into reports and checked for quality.

Sub-packages:
    sources    readers, writers and the versioned table store
    functions  column expressions (trimming, clipping, pattern search, time, money)
    operators  reusable DataFrame operators (joins, aggregates, upserts, history, checks)
    plans      the warehouse models, reports and batch jobs
    streaming  Structured Streaming versions of the purchase loads
"""

__version__ = "0.1.0"
