"""Tests for JDBC aggregate pushdown configuration. No database connection is required."""

import pytest

from crossfoot import JdbcCatalog, JdbcSplit


def test_jdbc_catalog_configures_aggregate_pushdown_and_partitioned_reads(spark):
    # The URL and password are dummy values.
    splits = {"wh_stock": JdbcSplit("sid", 0, 1_000, 16)}
    catalog = JdbcCatalog(
        spark, "jdbc:mysql://db.invalid", splits, {"password": "secret"}
    )
    settings = catalog.settings()
    prefix = "spark.sql.catalog.warehouse"
    catalog_class = spark._jvm.java.lang.Class.forName(settings.pop(prefix))
    jdbc_options = (
        spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions
    )

    assert "TableCatalog" in [
        interface.getSimpleName() for interface in catalog_class.getInterfaces()
    ]
    assert settings[f"{prefix}.{jdbc_options.JDBC_PUSHDOWN_AGGREGATE()}"] == "true"
    assert (settings[f"{prefix}.url"], settings[f"{prefix}.password"]) == (
        catalog.url,
        "secret",
    )
    assert list(catalog.scan_options("wh_stock").values()) == ["sid", "0", "1000", "16"]
    assert "secret" not in repr(catalog)
    with pytest.raises(KeyError, match="No split"):
        catalog["wh_traffic"]
