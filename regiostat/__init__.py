"""regiostat: regional economic and demographic statistics on Spark.

Landed API records (region lists, place lists, population and GDP payloads)
become clean dimensions and a fact table; facts are ranked and clustered per
vintage, kept in a warehouse through validated upserts, and summarised into
regional reports. Every operator is a DataFrame -> DataFrame function.
"""

__version__ = "0.1.0"
