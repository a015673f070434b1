"""Where jobs may write."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from orderlake.session import checkpoint_root


def _session(master: str, given: str | None = None) -> SimpleNamespace:
    settings = {"spark.master": master, "spark.sql.warehouse.dir": "/warehouse"}
    context = SimpleNamespace(getCheckpointDir=lambda: given)
    return SimpleNamespace(conf=SimpleNamespace(get=settings.get), sparkContext=context)


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("spark://host:7077"))


def test_a_folder_given_by_the_application_is_used():
    assert checkpoint_root(_session("yarn", "hdfs://shared/here")) == "hdfs://shared/here"
