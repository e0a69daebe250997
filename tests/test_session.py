"""Jobs write under the cluster's shared folder, each call in a new folder, with UTC settings."""

from __future__ import annotations

from fleetlens.session import REQUIRED_CONF, configure, new_location, shared_root


def test_shared_root_follows_the_checkpoint_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == root.rstrip("/")
    a, b = new_location(spark, "job"), new_location(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/fleetlens/job-")


def test_configure_sets_what_results_depend_on(spark):
    configure(spark)
    configure(spark)
    for key, value in REQUIRED_CONF.items():
        assert spark.conf.get(key) == value
