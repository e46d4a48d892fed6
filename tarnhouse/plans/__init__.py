"""SQL pipelines that transform data through the ``raw``, ``com`` and ``cur`` layers."""

from tarnhouse.plans.order_ranking import layered_order_ranking
from tarnhouse.plans.region_worksheet import sql_worksheet
from tarnhouse.plans.scorecard import user_sql_steps
from tarnhouse.plans.staff_summary import layered_sql_refresh

__all__ = [
    "layered_order_ranking",
    "layered_sql_refresh",
    "sql_worksheet",
    "user_sql_steps",
]
