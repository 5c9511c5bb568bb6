"""The command line runs a job by name and writes its result."""

import tempfile

from ridelake.__main__ import main


def test_cli_writes_job_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/dim_cities"
    main(["layers.dim_cities", sf001, out])
    written = spark.read.parquet(out)
    assert written.columns == ["city_id", "city_name", "country", "launch_date"]
    assert written.count() == spark.read.parquet(f"{sf001}/cities_raw.parquet") \
        .where("city_id >= 0").select("city_id").distinct().count()
