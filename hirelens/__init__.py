"""hirelens: job-market analytics on Spark.

Cleaning of scraped job postings, job names recovered from posting links,
skill normalisation and demand reports, repeated and near-duplicate posting
analysis, title clustering, naive Bayes title and skill models, and streaming
versions of the cleaning, upsert and counting jobs. See ``hirelens.plans.queries``
for the named queries and ``python -m hirelens list`` for a summary.
"""

__version__ = "0.1.0"
