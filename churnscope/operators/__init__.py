"""DataFrame -> DataFrame operators of the churn job."""
