import os

import pytest
from pyspark.sql import SparkSession

SCHEMAS = {
    "landed_files": "file_id bigint, folder string, file_name string, url string, as_of timestamp, "
                    "fetched_at timestamp, status int, n_bytes bigint, header string",
    "reading_rows": "file_id bigint, row_pos int, row_json string",
    "station_meta_rows": "period string, row_pos bigint, row_json string",
    "sensor_meta_rows": "period string, row_pos bigint, row_json string",
    "meta_headers": "period string, kind string, header string",
    "station_registry": "id bigint, wsi string, gh_id string, full_name string, x double, y double, elevation double",
    "element_registry": "id bigint, cadence string, abbreviation string, name string, unit string",
    "registry_links": "cadence string, station_id bigint, element_id bigint",
    "listing_pages": "page_id bigint, folder_url string, fetched_at timestamp, status int, html string",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def make_tables(spark, tmp_path):
    """Write hand-built tables as Parquet under a fresh folder and return its path.

    Tables not given are written empty, so every job finds all its inputs.
    """

    def build(**tables):
        root = tmp_path / "tables"
        for name, schema in SCHEMAS.items():
            rows = tables.get(name, [])
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(str(root / f"{name}.parquet"))
        return str(root)

    return build
