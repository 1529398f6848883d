"""defectlens: vehicle complaint and recall analytics on Spark.

Turns landed complaint and recall records (or raw API responses) into
deduplicated, typed tables, ranks model x component pairs by frequency and
weighted severity, measures the time from first complaint to recall, audits
data quality, and publishes the results as catalog tables and BI files.
"""

__version__ = "0.1.0"
