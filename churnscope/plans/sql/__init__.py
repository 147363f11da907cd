"""Reference SQL for the jobs, in DuckDB's dialect, over the raw exports
registered as views under their table names.

The statements state each result in its plainest form (DISTINCT, correlated
subqueries, LAG) so that comparing them with the Spark jobs also checks the
shortcuts the jobs take.  ``{valid}`` in a statement expands to the shared
definitions of valid rows in ``valid_rows.sql``, ``{conformed}`` to the
base-table rules in ``conformed.sql`` and ``{valid_conformed}`` to the
valid-row definitions read from the conformed tables instead of the raw ones.
``{features_at}`` expands to the features at several cutoffs in ``features_at.sql``,
``{valid_as_known}`` to the valid-row definitions with the changes in ``s`` and ``a`` applied.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


_FRAGMENTS = ("valid_rows", "conformed", "features_at")
_CONFORMED_SOURCES = {"FROM customers": "FROM acc_customers",
                      "FROM purchase_orders": "FROM acc_orders",
                      "FROM order_items": "FROM acc_items"}


_CHANGED = """vo AS (
  SELECT * FROM (SELECT po.order_id, customer_id, order_date, coalesce(a.total_amount, po.total_amount) AS total_amount,
    coalesce(s.status, po.status) AS status
  FROM po LEFT JOIN s ON s.order_id = po.order_id LEFT JOIN a ON a.order_id = po.order_id)"""


def reference_sql(name: str) -> str:
    """The reference statement that states what job ``name`` returns."""
    return expand((_HERE / f"{name}.sql").read_text())


def expand(text: str) -> str:
    """Replace the shared-definition placeholders in a statement."""
    valid = (_HERE / "valid_rows.sql").read_text().strip()
    valid_conformed = valid
    for raw, conformed in _CONFORMED_SOURCES.items():
        valid_conformed = valid_conformed.replace(raw, conformed)
    as_known = valid.replace("vo AS (\n  SELECT * FROM po", _CHANGED)
    return (text.replace("{valid_conformed}", valid_conformed)
            .replace("{features_at}", (_HERE / "features_at.sql").read_text().strip())
            .replace("{valid_as_known}", as_known)
            .replace("{valid}", valid)
            .replace("{conformed}", (_HERE / "conformed.sql").read_text().strip()))


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _FRAGMENTS)
