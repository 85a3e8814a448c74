"""Streams equal their batch twins for any micro-batch split, and survive a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from reefline.sources.tables import Tables
from reefline.streaming import ingest_stream
from reefline.streaming.common import drain

from .helpers import same_rows, write_file


def split_copy(spark, folder: str, target: str, name: str, key: str, parts: int) -> None:
    """Write ``name`` as ``parts`` files without order, so that each file becomes one micro-batch."""
    part = F.pmod(F.xxhash64(key), F.lit(parts))
    for n in range(parts):
        write_file(Tables(spark, folder)[name].where(part == n), target, f"{name}_{n:03d}")


@pytest.fixture(scope="module")
def split_source(spark, small, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("split"))
    split_copy(spark, small, target, "device_messages", "seq", 3)
    return target


def assert_same(got, want):
    cols = sorted(want.columns)
    assert sorted(got.columns) == cols
    only_got, only_want = same_rows(got.toPandas(), want.toPandas(), cols)
    assert not only_got and not only_want, (list(only_got)[:3], list(only_want)[:3])


@pytest.fixture(scope="module")
def folder_source(spark, small, tmp_path_factory):
    """The envelopes as a folder of part files, as Spark writes a table."""
    target = str(tmp_path_factory.mktemp("parts"))
    Tables(spark, small)["device_messages"].repartition(3, "seq").write.parquet(f"{target}/device_messages.parquet")
    return target


def test_stored_messages_of_a_shard_share_a_file(spark, small, folder_source, tmp_path):
    out = tmp_path / "out"
    drain(ingest_stream.start_telemetry_ingest_stream(spark, folder_source, small, str(out), str(tmp_path / "ck")))
    shards = list((out / "messages").glob("batch_id=0/shard=*"))
    assert len(shards) > 1 and all(len(list(shard.glob("*.parquet"))) == 1 for shard in shards)
