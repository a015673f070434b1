"""DataFrame-in, DataFrame-out operators: the quality gate and load
transformations, the business reports, the dashboard datasets, profiles,
discount analyses, audits, approximate variants and the distributed running
total they share."""
