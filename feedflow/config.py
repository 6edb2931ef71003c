"""Deployment settings and their defaults."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields

DEFAULT_TOPIC = "customer_feed"

# Thresholds and trigger intervals, in seconds.
STALE_THRESHOLD = 10
FRESH_THRESHOLD = 2
CONSUME_INTERVAL = 1
CLEANSE_INTERVAL = 20
MONITOR_INTERVAL = 3

# Number of rows shown in a batch preview.
PREVIEW_ROWS = 20


@dataclass(frozen=True)
class Settings:
    """Storage locations and trigger intervals for a pipeline.

    Attributes:
        root: Base folder on shared storage for the output of every stage.
        topic: Name of the topic between producer and consumer.
        brokers: Kafka bootstrap servers. If unset, a folder under `root` serves as the topic.
        kafka_options: Additional options for Spark's Kafka source and sink.
        topic_writes: Number of writes a publish is split into. Each write fails independently.
        ledger_tables: Folder containing a `processed_ledger` table. If set, the ledger's ids count
            as processed instead of those in the daily dataset. The table need not exist yet.
        preview: Whether the consumer and cleansing job print the first rows they write.
        report_per_feed: Whether the daily report has one row per feed or one row for all feeds.
        fresh_within: Seconds after a publish during which the gate stays open.
        stale_after: Seconds of inactivity after which a feed no longer counts as streaming.
        consume_every: Trigger interval of the consumer, in seconds.
        cleanse_every: Trigger interval of the cleansing job, in seconds.
        monitor_every: Refresh interval of the live report, in seconds.
    """

    root: str
    topic: str = DEFAULT_TOPIC
    brokers: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict)
    topic_writes: int = 1
    ledger_tables: str | None = None
    preview: bool = False
    report_per_feed: bool = True
    fresh_within: int = FRESH_THRESHOLD
    stale_after: int = STALE_THRESHOLD
    consume_every: int = CONSUME_INTERVAL
    cleanse_every: int = CLEANSE_INTERVAL
    monitor_every: int = MONITOR_INTERVAL

    @classmethod
    def load(cls, path: str) -> Settings:
        """Load settings from a TOML file, rejecting unknown keys."""
        with open(path, "rb") as file:
            values = tomllib.load(file)
        unknown_keys = sorted(values.keys() - {setting.name for setting in fields(cls)})
        if unknown_keys:
            raise ValueError(f"{path}: unknown settings: {', '.join(unknown_keys)}")
        if "root" not in values:
            raise ValueError(f"{path}: the setting 'root' is required")
        return cls(**values)
