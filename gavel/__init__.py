"""gavel: auction demand analytics on Spark.

Builds per-lot feature tables from lot, auction and daily engagement data,
trains and tunes a random-forest model of final bid counts with Spark MLlib,
and scores upcoming auctions into partitioned reports and a prediction table.
Every step is a DataFrame transformation, so the work is planned by Catalyst
and spread over the cluster.
"""

__all__ = ["config", "session"]
