"""meterline: usage metering for shared object storage on Spark.

Turns server access logs and object inventories into per-workspace billing
records: API calls and data transfer by egress class per billing period, and
point-in-time storage samples.  Every operator is a function from DataFrames
to DataFrames; the jobs in :mod:`meterline.jobs` wire them to tables.
"""

from meterline.settings import MeteringSettings

__all__ = ["MeteringSettings"]
