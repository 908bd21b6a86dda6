"""DuckDB SQL fragments shared by multiple queries."""

VIEWS_AND_CLICKS = "count(*) FILTER (event = 'view') AS views, count(*) FILTER (event = 'click') AS clicks"

VALID_CTR_CONDITION = "views > 0 AND clicks <= views"

EVENT_REVENUE = """coalesce(CASE
    WHEN ad_cost_type = 'CPC' AND event = 'click' THEN ad_cost::DECIMAL(24, 9)
    WHEN ad_cost_type = 'CPM' AND event = 'view' THEN ad_cost::DECIMAL(24, 9) * 0.001
END, 0)"""

LOCAL_START = "(trip_start_timestamp + INTERVAL 3 HOUR)"


def build_counts_subquery(group_keys: str, where: str = "true") -> str:
    """Build a subquery that counts ad ``views`` and ``clicks``, grouped by ``group_keys``."""
    return f"(SELECT {group_keys}, {VIEWS_AND_CLICKS} FROM ad_events WHERE {where} GROUP BY ALL)"


def build_not_missing_condition(*columns: str) -> str:
    """Build a predicate checking that none of the given numeric columns is null or NaN.

    Values are compared as strings because DuckDB evaluates ``isnan`` from Parquet statistics, which can omit NaN.
    """
    return " AND ".join(f"{column}::VARCHAR NOT LIKE '%nan'" for column in columns)
