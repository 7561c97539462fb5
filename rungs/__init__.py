"""rungs: competency-assessment scoring on Spark.

People are rated 0-5 on technical capabilities and on behaviours. Stage one
rolls the capability ratings into a *domain expertise* level per person; that
level joins the behaviour ratings as one more row, and stage two rolls those
into an *overall expertise* level.

Two rule profiles are provided:

* the **warehouse** profile (``rungs.plans.warehouse``) scores staged loads
  against everything the role's current catalog requires and publishes three
  period-partitioned fact tables;
* the **workbook** profile (``rungs.plans.workbook``) scores each rating
  workbook on the capabilities actually rated and publishes versioned
  results.

Everything is a lazy ``DataFrame -> DataFrame`` function; I/O sits at the
edges (``rungs.sources``).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
