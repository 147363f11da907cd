"""Time windows that define the churn problem."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class ChurnWindows:
    """Observation and prediction windows; every bound is inclusive.

    Features are computed from orders in ``obs_start..obs_end``; the part of
    that window from ``recent_start`` on is the "recent" (``_3m``) part.  A
    customer active in the observation window is churned when they place no
    order in ``pred_start..pred_end``.
    """

    obs_start: date = date(2024, 1, 1)
    recent_start: date = date(2024, 4, 1)
    obs_end: date = date(2024, 6, 30)
    pred_start: date = date(2024, 7, 1)
    pred_end: date = date(2024, 8, 31)

    def __post_init__(self) -> None:
        if not (
            self.obs_start <= self.recent_start <= self.obs_end
            < self.pred_start <= self.pred_end
        ):
            raise ValueError(
                "windows must satisfy obs_start <= recent_start <= obs_end "
                f"< pred_start <= pred_end, got {self}"
            )


DEFAULT_WINDOWS = ChurnWindows()

# The 14 model features, in the order the models consume them.
FEATURE_COLUMNS: tuple[str, ...] = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value_lifetime",
    "avg_order_value_last_3m",
    "trend_ratio",
    "orders_last_3m",
    "orders_first_3m",
    "cancel_rate",
    "return_rate",
    "unique_categories",
    "avg_items_per_order",
    "unique_products",
    "avg_days_between_orders",
)

LABEL_COLUMN = "is_churned"
KEY_COLUMN = "customer_id"
