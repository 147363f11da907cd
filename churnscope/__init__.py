"""churnscope: customer-churn analytics as Spark DataFrame operators.

The library turns raw shop exports (customers, purchase orders, order lines,
order change feeds) into churn labels, behavioural features, data-quality
results, MLlib models, risk scores and portfolio summaries.  Every operator
takes and returns DataFrames, so Catalyst plans the whole job and the work is
spread over the cluster.
"""

from churnscope.config import ChurnWindows, DEFAULT_WINDOWS

__all__ = ["ChurnWindows", "DEFAULT_WINDOWS"]
