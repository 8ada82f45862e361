"""Reference SQL (DuckDB dialect) stating what several queries return.

The files in ``sql/`` are written straight from the query rules over the input
tables, independently of the Spark code, and serve as its test oracle. A file
may use the shared relations ``bill_dates`` (parsed receipt days),
``bill_items`` (bill lines) and ``daily_rows`` (daily spend); they are added
as common table expressions when the SQL is loaded.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"

# Shared relations in dependency order, and the file defining each.
SHARED = {"bill_dates": "bill_dates", "bill_items": "bill_items", "daily_rows": "daily_outcome"}

# Queries whose every output column the reference SQL states (no run-time stamps).
CHECKED_QUERIES = [
    "eligible_bills",
    "drop_placeholder_dates",
    "changed_since",
    "clean_bill_dates",
    "repair_date_text",
    "high_watermark",
    "category_of_labels",
    "date_text_profile",
    "item_json_profile",
    "backdated_bills",
    "duplicate_bill_entries",
    "issuer_text_variants",
    "archive_run_summary",
    "missed_at_mark",
    "latest_bill_versions",
    "retract_deleted_bills",
    "dedupe_record_items",
    "outcome_daily_compacted",
    "warehouse_daily_reconcile",
    "source_warehouse_reconcile",
    "charges_summary",
    "edit_latency",
    "monthly_spend_by_category",
    "store_spend_rollup",
    "category_share_by_store",
    "top_stores_by_month",
    "top_item_names",
    "issuer_spend",
    "running_store_spend",
    "trailing_week_spend",
    "unit_price_stats",
    "items_per_bill",
    "frequent_item_names",
    "quarantine_bills",
    "bill_total_mismatch",
    "bill_version_history",
    "unusual_store_days",
    "monthly_price_change",
    "missing_regular_expenses",
    "spend_entry_delay",
    "cheaper_suppliers",
]


def _body(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().strip().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The query's reference SQL with the shared relations it uses defined in front."""
    body = _body(name)
    used = {n for n in SHARED if re.search(rf"\b{n}\b", body)}
    if "daily_rows" in used:
        used.add("bill_items")
    ctes = [f"{n} AS ({_body(SHARED[n])})" for n in SHARED if n in used]
    if not ctes:
        return body
    if re.match(r"(?i)^with\s", body):
        return "WITH " + ", ".join(ctes) + ", " + body[4:].lstrip()
    return "WITH " + ", ".join(ctes) + "\n" + body
