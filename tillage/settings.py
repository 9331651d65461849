"""Campaign rules and tuning parameters, read from the Spark session config so that all jobs share them."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from decimal import Decimal

from pyspark.sql import SparkSession

PREFIX = "spark.tillage."

# States that are reported under a fixed zone, regardless of the zone their retailers were listed in.
ZONE_OVERRIDES = {"West Bengal": "East", "Karnataka": "South 2"}


@dataclass(frozen=True)
class Settings:
    """Job settings, each configurable as ``spark.tillage.<field>``. Non-string values are parsed as JSON.

    Attributes:
        min_quantity: exclusive lower bound on the quantity of a valid entry.
        max_quantity: exclusive upper bound on the quantity of a valid entry.
        zone_overrides: zone to report for a state, matched on the exact state name.
        source_label: value of the ``_source`` column in bronze.
        min_piece_rows: a key with fewer rows than this is never split across tasks.
        target_file_bytes: approximate file size for clustered tables.
        table_codec: Parquet compression codec for stored and published tables.
        stream_batch_bytes: maximum input size of a streaming micro-batch.
    """

    min_quantity: Decimal | int = 0
    max_quantity: Decimal | int = 10_000
    zone_overrides: Mapping[str, str] = field(default_factory=ZONE_OVERRIDES.copy)
    source_label: str = "postgres"
    min_piece_rows: int = 10_000
    target_file_bytes: int = 256 * 2**20
    table_codec: str = "zstd"
    stream_batch_bytes: int = 256 * 2**30

    @classmethod
    def of(cls, spark: SparkSession) -> Settings:
        overrides = {}
        for setting in fields(cls):
            raw_value = spark.conf.get(PREFIX + setting.name, None)
            if raw_value is not None:
                is_string = isinstance(setting.default, str)
                overrides[setting.name] = (
                    raw_value
                    if is_string
                    else json.loads(raw_value, parse_float=Decimal)
                )
        return cls(**overrides)
