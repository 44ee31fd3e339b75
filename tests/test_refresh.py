"""Loading landing files and refreshing the mart, in one go and as a stream that stops half-way (all rows are made up)."""

import os

import pytest
from pyspark.sql import functions as F

from ridelake.operators.allocation import build_mart
from ridelake.operators.dedup import distinct_passes, distinct_rides
from ridelake.plans.warehouse import PASSES_RAW, RIDES_RAW, Warehouse, build_models, refresh
from ridelake.schemas import MART_COLUMNS, PASS_COLUMNS, RIDE_COLUMNS
from ridelake.sources.landing import read_landing_folder
from ridelake.sources.spec import ColumnSpec, LoadSpec, SourceSpec
from ridelake.streaming import landing, rides as streams
from tests import fixtures as fx

KINDS = {"time_ride_start": "TIMESTAMP", "time_ride_end": "TIMESTAMP", "time_purchase": "TIMESTAMP", "gross_amount": "NUMERIC"}
SPEC = LoadSpec(sources=tuple(
    SourceSpec(prefix, table, tuple(ColumnSpec(c, "FLOAT" if c[:3] in ("lng", "lat") else KINDS.get(c, "STRING")) for c in columns))
    for prefix, table, columns in (("rides", RIDES_RAW, RIDE_COLUMNS), ("passes", PASSES_RAW, PASS_COLUMNS))))


def _put(folder, name, rows, columns):
    """Move a finished CSV file into the landing folder."""
    os.makedirs(folder, exist_ok=True)
    part = os.path.join(os.path.dirname(folder), f"{name}.part")
    with open(part, "w") as file:
        file.write("\n".join([",".join(columns), *[",".join("" if v is None else str(v) for v in row) for row in rows]]) + "\n")
    os.rename(part, os.path.join(folder, name))


def _warehouse(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    fx.rides_raw(spark, fx.RIDES[:6]).write.parquet(wh.raw_path(RIDES_RAW))
    fx.passes_raw(spark, fx.PASSES[:2]).write.parquet(wh.raw_path(PASSES_RAW))
    build_models(wh)
    return wh


def _mart(df):
    return sorted(map(str, df.select(*MART_COLUMNS).collect()))


def _rebuilt(spark, rides=fx.RIDES, passes=fx.PASSES):
    return _mart(build_mart(distinct_rides(fx.rides_raw(spark, rides)), distinct_passes(fx.passes_raw(spark, passes))))


def test_a_clean_load_rebuilds_the_models(spark, scratch):
    wh, folder = _warehouse(spark, scratch), os.path.join(scratch, "landing")
    before = _mart(wh.mart())
    _put(folder, "rides_1.csv", fx.RIDES[6:], RIDE_COLUMNS)
    _put(folder, "passes_1.csv", fx.PASSES[2:], PASS_COLUMNS)
    _put(folder, "passes_2.csv", [("p7", "soon", "1")], PASS_COLUMNS)
    listing, lines = read_landing_folder(spark, folder)
    result = refresh(wh, lines, listing, SPEC)
    assert (result.status, result.checks) == (2, None) and _mart(wh.mart()) == before
    result = refresh(wh, lines, listing.where("file_path != 'passes_2.csv'"), SPEC)
    assert result.status == 0 and _mart(wh.mart()) == _rebuilt(spark)
    assert result.checks.count() == 6


@pytest.mark.parametrize("stops", ["before the refresh", "after the refresh"])
def test_a_stopped_stream_resumes_with_the_same_mart(spark, scratch, stops):
    wh, folder = _warehouse(spark, scratch), os.path.join(scratch, "landing")
    handle = landing.ingest_and_refresh_writer(wh, SPEC, root=folder)

    def run(handler):
        streams.run(landing.file_stream(spark, folder, max_files_per_trigger=1).writeStream.foreachBatch(handler),
                    os.path.join(scratch, "checkpoint"))

    def stopping(batch, batch_id):
        if stops == "after the refresh":
            handle(batch, batch_id)
        raise RuntimeError("stopped for the test")
    _put(folder, "rides_1.csv", fx.RIDES[6:9], RIDE_COLUMNS)
    run(handle)
    _put(folder, "passes_1.csv", fx.PASSES[2:], PASS_COLUMNS)
    with pytest.raises(Exception, match="stopped for the test"):
        run(stopping)
    _put(folder, "rides_2.csv", fx.RIDES[9:], RIDE_COLUMNS)
    run(handle)
    assert _mart(wh.mart()) == _rebuilt(spark)
    assert wh.rides_raw().where(F.col("source_file") == "rides_2.csv").count() == len(fx.RIDES[9:])
