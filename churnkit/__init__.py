"""churnkit: customer-retention analytics as Spark jobs.

The library profiles a customer table with a 0/1 churn outcome, measures
churn rates and deposits at risk by segment, tests group differences with
Welch's t-test, prepares model features, trains class-weighted logistic
regression and random forest models, evaluates churn scores with exact
threshold sweeps and precision-recall curves, and publishes the ranked list of
customers to contact.  Every step is a DataFrame-to-DataFrame function so that
Catalyst plans it and the work is spread over the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
