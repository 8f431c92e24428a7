"""Subscription and renewal analytics on Spark.

The library selects the active book of subscription agreements as of a
given instant, joins each agreement revision to its account, owner, contact,
order lines and renewal quotes, and values the book per agreement and per
product line in billing currency and USD.  Everything is expressed with the
DataFrame API so Catalyst plans the joins, aggregations and sorts.
"""

from renewbook.config import ReportConfig, standard_config

__all__ = ["ReportConfig", "standard_config"]
