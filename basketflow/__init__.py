"""basketflow: a Spark-native warehouse for marketplace order data.

Raw text feeds are typed and deduplicated (silver), checked, shaped into a
star schema (gold) and scored by recency, frequency and monetary value (RFM)
for segment, revenue and targeting reports. Every step is a DataFrame
function built from Spark's own expressions; results are deterministic at
any scale and independent of partitioning, arrival order and time zone.
"""

__version__ = "0.1.0"
