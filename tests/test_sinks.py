"""Sinks: topic messages, the ward archive, the CSV report, JSON lines and retained tables, read back."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from civicstream.plans import  transit


def test_enriched_message_keeps_unknown_fields(spark, odd_dir):
    msgs = transit.enriched_messages(spark, odd_dir)
    with_door = msgs.filter(F.col("value").contains("door_state")).first()
    obj = json.loads(with_door.value)
    assert "door_state" in obj and obj["enrichment_status"] in ("SUCCESS", "UNMAPPED_ROUTE")
    assert with_door.key is None or isinstance(with_door.key, str)
