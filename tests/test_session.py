"""Partition numbers follow the size of the tables that are read."""

import pytest
from conftest import scale_dir

from shelfwork import session
from shelfwork.plans.estimates import approx_top_books
from shelfwork.sources.tables import read_library, read_table


@pytest.fixture()
def settings(spark):
    """The session, without what a test sets in it."""
    yield spark
    for name in (session._FIRST_PARTITIONS, *session.TASK_CONF):
        spark.conf.unset(name)


def test_larger_tables_get_more_partitions(settings, monkeypatch):
    folder = scale_dir("sf0.01")
    counts = sorted(map(tuple, approx_top_books(read_library(settings, folder)).collect()))
    assert session.shuffle_partitions(settings) == 8
    monkeypatch.setattr(session, "PARTITION_BYTES", 10_000)
    lib = read_library(settings, folder)
    many = session.shuffle_partitions(settings)
    assert many > 20 and settings.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    read_table(settings, folder, "genres")
    assert session.shuffle_partitions(settings) == many  # a small table takes none away
    assert sorted(map(tuple, approx_top_books(lib).collect())) == counts


def test_small_partitions_are_joined_up_to_a_few_megabytes(settings, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_BYTES", 10_000)
    read_table(settings, scale_dir("sf0.01"), "borrowings")
    assert settings.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "4m"


def test_sizes_set_by_the_user_stay(settings, monkeypatch):
    settings.conf.set("spark.sql.files.maxPartitionBytes", "5m")
    monkeypatch.setattr(session, "PARTITION_BYTES", 10_000)
    read_table(settings, scale_dir("sf0.01"), "borrowings")
    assert settings.conf.get("spark.sql.files.maxPartitionBytes") == "5m"
