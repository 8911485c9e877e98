"""Refresh the device manufacturer lookup from the downloaded OUI registry."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from watchmill import schemas
from watchmill.operators.makers import active_prefixes, clean_register
from watchmill.sources import scratch
from watchmill.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshedLookup:
    """The refreshed lookup table and the active OUI prefixes missing from the registry."""

    lookup: DataFrame
    unmatched: DataFrame
    active_count: int
    matched_count: int


def refresh_lookup(
    registry_df: DataFrame, events: DataFrame, output: str
) -> RefreshedLookup:
    """Write the CSV tables oui_lookup and oui_unmatched under `output`, both sorted by prefix."""
    spark = events.sparkSession
    registered_df = clean_register(registry_df).selectExpr("*", "true AS listed")
    with scratch.temp_workspace(spark, "makers") as workspace:
        active_df = active_prefixes(events).join(registered_df, "oui_hex", "left")
        active_df = scratch.materialize(active_df, "active", workspace.path)
        matched_df = active_df.filter("listed").drop("listed")
        unmatched_df = active_df.filter("listed IS NULL").select("oui_hex")
        lookup_path = write_csv(matched_df.orderBy("oui_hex"), output, "oui_lookup")
        unmatched_path = write_csv(
            unmatched_df.orderBy("oui_hex"), output, "oui_unmatched"
        )
        active_count, matched_count = active_df.selectExpr(
            "count(*)", "count(listed)"
        ).first()
    log.info(
        "matched %d of %d prefixes; see %s", matched_count, active_count, unmatched_path
    )
    return RefreshedLookup(
        read_csv(spark, lookup_path, schemas.OUI_LOOKUP),
        read_csv(spark, unmatched_path, "oui_hex string"),
        active_count,
        matched_count,
    )
