"""sitescope: location and market analysis for choosing auto-parts store sites, on Spark.

Given candidate sites (circles), a places directory, archived nearby-search
responses, census sectors and a registered vehicle fleet, the package finds
competitors and related businesses around every site, deduplicates them the way
the collectors do (first hit wins), summarises demographics and fleet, and ranks
the sites by an opportunity score. Every operator is a DataFrame transformation,
so one neighbourhood and a whole country run through the same plan.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
