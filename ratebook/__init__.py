"""ratebook: contract-rate resolution and provider-network analytics on Spark.

The package prices procedures from five tiers of effective-dated provider
contracts, resolves which rate applies to each provider, procedure,
occupation and age band, summarises paid claims over the last twelve closed
months and compares providers across the network.  Everything is expressed
with DataFrame operations so that Catalyst and adaptive execution plan the
work; see ``ratebook.catalog`` for the runnable jobs.
"""

__all__ = ["catalog", "config"]
