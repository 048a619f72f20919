"""parishflow: demand features, labels, a decision-tree recommender and drift checks
for cylinder distribution to parishes, as Spark DataFrame jobs."""

__version__ = "0.1.0"
