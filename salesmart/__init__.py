"""salesmart: a Spark warehouse for retail sales exports.

Sale records (typed tables or raw CSV deliveries) are cleaned, turned into a star schema of seven
dimensions and one fact table with reproducible surrogate keys, audited, and aggregated into six
data marts with reports on top. Everything runs as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
