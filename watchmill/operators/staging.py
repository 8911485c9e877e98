"""Staging views over the viewing history, and their enrichment with lookup data.

Lookup joins have no broadcast hint: Spark broadcasts them automatically based on their size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring

from watchmill.functions.formats import oui_prefix

# Default values for rows with no lookup match.
DEFAULT_SEGMENT = "Uncategorized"
DEFAULT_MANUFACTURER = "Unknown Manufacturer"
DEFAULT_COUNTRY = "Unknown"
DEFAULT_REGION = "Unknown"

# Whole seconds never fall halfway between hundredths of a minute, so the cheaper rint has no ties.
DURATION_MINUTES_EXPR = (
    "rint(total_duration_seconds * 100D / 60) / 100 AS total_duration_minutes"
)
EVENT_COLUMNS = (
    "event_id",
    "contract_id",
    "device_mac",
    "app_name",
    "total_duration_seconds",
)
_DATE_PARTS = (
    "substr(batch_date, 1, 4) AS view_year",
    "substr(batch_date, 5, 2) AS view_month",
    "substr(batch_date, 7, 2) AS view_day",
)


@dataclass(frozen=True)
class View:
    """A projection and a filter, defined once for both DataFrames and the catalog."""

    source: str
    columns: tuple[str, ...]
    condition: str = "true"

    def of(self, source_df: DataFrame) -> DataFrame:
        """Apply the view's filter and projection to a DataFrame."""
        return source_df.filter(self.condition).selectExpr(*self.columns)

    def sql(self, source_name: str) -> str:
        """Return the view's SQL query over the named table or view."""
        return f"SELECT {', '.join(self.columns)} FROM {source_name} WHERE {self.condition}"


VIEWS = {
    "staging_all": View(
        "viewing_history",
        (
            *EVENT_COLUMNS,
            "batch_date",
            DURATION_MINUTES_EXPR,
            *_DATE_PARTS,
            "is_fraudulent",
            "fraud_reasons",
        ),
    ),
    "staging_valid": View(
        "staging_all",
        (
            *EVENT_COLUMNS,
            "total_duration_minutes",
            "batch_date",
            "view_year",
            "view_month",
            "view_day",
        ),
        "NOT is_fraudulent",
    ),
    "staging_fraud": View("staging_all", ("*",), "is_fraudulent"),
}


def register_views(history_df: DataFrame) -> dict[str, DataFrame]:
    """Register the viewing history and staging views as temp views, and return them by name."""
    views = {"viewing_history": history_df}
    for name, view in VIEWS.items():
        views[name] = view.of(views[view.source])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def stage_clean(clean_df: DataFrame) -> DataFrame:
    """Build staging_valid rows directly from events that are known to be clean."""
    return clean_df.selectExpr(
        *EVENT_COLUMNS, DURATION_MINUTES_EXPR, "batch_date", *_DATE_PARTS
    )


def with_segment(df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Add app_segment by exact match on app_name."""
    lookup_df = segments_df.selectExpr("apps AS app_name", "segment AS app_segment")
    return df.join(lookup_df, "app_name", "left").fillna(
        {"app_segment": DEFAULT_SEGMENT}
    )


def with_manufacturer(df: DataFrame, oui_lookup_df: DataFrame) -> DataFrame:
    """Add mac_oui, device_manufacturer and device_country using the OUI prefix of device_mac."""
    lookup_df = oui_lookup_df.selectExpr(
        "oui_hex AS mac_oui",
        "manufacturer AS device_manufacturer",
        "country_code AS device_country",
    )
    return (
        df.withColumn("mac_oui", oui_prefix(col("device_mac")))
        .join(lookup_df, "mac_oui", "left")
        .fillna(
            {
                "device_manufacturer": DEFAULT_MANUFACTURER,
                "device_country": DEFAULT_COUNTRY,
            }
        )
    )


def with_region(df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Add region_name using the first two letters of contract_id."""
    return (
        df.withColumn("prefix", substring("contract_id", 1, 2))
        .join(regions_df, "prefix", "left")
        .fillna({"region_name": DEFAULT_REGION})
        .drop("prefix")
    )


def enrich(
    valid_df: DataFrame, segments_df: DataFrame, oui_lookup_df: DataFrame
) -> DataFrame:
    """Enrich staging_valid with content segment, device manufacturer and manufacturer country."""
    return with_manufacturer(with_segment(valid_df, segments_df), oui_lookup_df).select(
        "event_id",
        "contract_id",
        "device_mac",
        "mac_oui",
        "app_name",
        "total_duration_seconds",
        "total_duration_minutes",
        "batch_date",
        "view_year",
        "view_month",
        "view_day",
        "app_segment",
        "device_manufacturer",
        "device_country",
    )
