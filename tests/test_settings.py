"""User settings are respected, with no silent overrides or fallbacks."""

import zoneinfo

import pytest
from pyspark.sql.functions import lit

from tests.support.plans import get_physical_plan
from tickwright.functions import avro, clock
from tickwright.schemas import Envelope
from tickwright.session import settings
from tickwright.sources.tables import (
    BATCH_BYTES_KEY,
    PARSING_TASKS_KEY,
    get_batch_options,
    repartition_for_parsing,
)


def test_native_codec_is_opt_in(spark, monkeypatch):
    native_envelope = Envelope.load(native_codec=True)
    monkeypatch.setattr(avro, "has_avro_package", lambda spark: True)
    assert isinstance(avro.get_codec(spark), avro.ArrowCodec)
    assert isinstance(avro.get_codec(spark, native_envelope), avro.NativeCodec)
    monkeypatch.setattr(avro, "has_avro_package", lambda spark: False)
    with pytest.raises(RuntimeError, match="spark-avro"):
        avro.get_codec(spark, native_envelope)


def test_missing_tzdata_raises_error(spark, monkeypatch):
    monkeypatch.setattr(zoneinfo, "available_timezones", set)
    with pytest.raises(RuntimeError, match="tzdata"):
        clock.is_iana_zone(lit("UTC"))


@pytest.mark.parametrize("tasks", [0, 3])
def test_parsing_tasks_setting_controls_repartitioning(spark, tasks):
    with settings(spark, {PARSING_TASKS_KEY: str(tasks)}):
        plan = get_physical_plan(repartition_for_parsing(spark.range(9)))
    assert ("RoundRobinPartitioning(3)" in plan) == ("Exchange" in plan) == bool(tasks)


def test_explicit_batch_limit_overrides_session_setting(spark):
    explicit_options = {"maxFilesPerTrigger": "2"}
    with settings(spark, {BATCH_BYTES_KEY: "7"}):
        assert get_batch_options(spark) == {"maxBytesPerTrigger": "7"}
        assert get_batch_options(spark, explicit_options) == explicit_options
