"""Tests for the SparkSession configuration applied by build_session."""

from bonusbook import build_session
from bonusbook.session import ADAPTIVE_SETTINGS, STARTUP_SETTINGS


def test_applies_recommended_settings(spark):
    recommended = STARTUP_SETTINGS | ADAPTIVE_SETTINGS
    assert {
        conf_key: spark.conf.get(conf_key) for conf_key in recommended
    } == recommended


def test_preserves_existing_settings(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session = build_session()
    session.conf.set(conf_key, "false")
    try:
        assert build_session().conf.get(conf_key) == "false"
    finally:
        session.conf.set(conf_key, ADAPTIVE_SETTINGS[conf_key])
