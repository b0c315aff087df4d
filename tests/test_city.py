"""All live jobs together: an idle feed, a stop in the middle and a failing job."""

from __future__ import annotations

import os
from unittest.mock import MagicMock

import pytest

from civicstream import config
from civicstream.sources import landed, sinks
from tests import model


def stand_in(error=None, active=False):
    query = MagicMock(isActive=active, status={"isTriggerActive": False})
    query.exception.return_value = error
    return query


def options(calls) -> dict:
    """The options of a chain of reader or writer calls."""
    return {c.args[0]: c.args[1] for c in calls.mock_calls if c[0].split(".")[-1] == "option"}


def test_topics_are_read_and_written_through_the_broker(spark):
    session = MagicMock()
    landed.read_topic_stream(session, "broker:9092", "bus_gps", "earliest")
    session.readStream.format.assert_called_once_with("kafka")
    given = options(session.readStream)
    assert (given["kafka.bootstrap.servers"], given["subscribe"], given["startingOffsets"]) == ("broker:9092", "bus_gps", "earliest")
    assert given["maxOffsetsPerTrigger"] == landed.MAX_OFFSETS_PER_TRIGGER

    messages = MagicMock()
    sinks.write_topic(messages, "incidents", "broker:9092", path="/unused")
    writer = messages.select.return_value.write
    writer.format.assert_called_once_with("kafka")
    given = options(writer)
    assert (given["topic"], given["kafka.acks"], given["kafka.enable.idempotence"]) == ("incidents", "all", "true")
    messages.write.mode.assert_not_called()
