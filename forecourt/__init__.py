"""Forecourt: a Spark lakehouse for monthly car sales by brand.

CSV loads are validated and routed to bronze or quarantine. Bronze is published to silver for
analytics and to a keyed serving table for lookups. Gold views provide market reports.
"""

__version__ = "0.2.0"
