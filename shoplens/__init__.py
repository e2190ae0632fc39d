"""Shop analytics on Spark: load and audit the shop tables, then compute the
funnel, engagement, revenue, cohort, channel, product and buyer reports."""

__version__ = "0.1.0"
