"""cartwheel: commerce analytics as composable Spark DataFrame jobs.

Three families of data work, all expressed with built-in Spark SQL so Catalyst
plans them and the same code runs on a laptop or a cluster:

* baskets: raw CSV basket lines -> parsed baskets -> product lists, counts,
  rankings, co-occurrence, itemsets and sketches;
* listings: a short-let listings scrape -> price and capacity summaries;
* subscriptions: plan period exports and plan change logs -> lifecycle events
  (Subscribed, Upgraded, Downgraded, Cancelled) and the reports built on them.

Transforms take and return DataFrames; jobs in ``cartwheel.plans`` read tables
from a folder and return the result DataFrame without collecting it.
"""

__version__ = "0.1.0"
