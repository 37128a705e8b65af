"""shopfuse: a Spark-native pipeline for a laptop price-comparison catalog.

It turns raw shop feeds and stored shop pages into cleaned listings, links
listings of the same product across shops, fuses them into catalog records
with per-shop offers, and merges the results into served tables in batch or
incrementally. The same building blocks clean and profile room-rental adverts.

Everything is expressed with the DataFrame API so that Catalyst plans it and
the work is partitioned across the cluster; Python runs inside tasks only to
parse HTML.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
