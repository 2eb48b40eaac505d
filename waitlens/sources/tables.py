"""Reading the landed tables from a folder of Parquet files.

Every table is read with an explicit schema, so nothing is inferred and a
missing column fails at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from waitlens.session import spread_input

S, L, TS = T.StringType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "ed_wait_extract": _schema(
        ("Hospital_Name", S),
        ("OH_Region", S),
        ("Peer_Group", S),
        ("Reporting_Period", S),
        ("Indicator_Code", S),
        ("Avg_Hours", S),
        ("Patient_Volume", S),
        ("Pct_Within_Target", S),
        ("Target_Hours", S),
        ("source_file", S),
        ("line_no", L),
        ("received_at", TS),
    ),
    "legacy_extract_lines": _schema(("source_file", S), ("line_no", L), ("line", S)),
    "hospital_aliases": _schema(("alias", S), ("canonical", S)),
    "indicator_labels": _schema(("indicator_code", S), ("indicator_label", S)),
    "submission_reviews": _schema(
        ("review_id", L),
        ("source_file", S),
        ("line_no", L),
        ("verdict", S),
        ("reason", S),
        ("reviewer", S),
        ("reviewed_at", TS),
    ),
    "dashboard_requests": _schema(("request_id", L), ("requested_at", TS), ("region", S), ("month_label", S)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


# Row-level landed tables; the others are lookups.
ROW_TABLES = ("ed_wait_extract", "legacy_extract_lines")


class Landing:
    """The landed tables of one data folder.

    Row-level tables are dealt out if the session asks for it (see `spread_input`);
    `keep_order=True` reads them as stored in any case.
    """

    def __init__(self, spark: SparkSession, data_dir: str, keep_order: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.keep_order = keep_order

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name)
        if name in ROW_TABLES and not self.keep_order:
            df = spread_input(df)
        return df

    @property
    def extract(self) -> DataFrame:
        return self.table("ed_wait_extract")

    @property
    def legacy_lines(self) -> DataFrame:
        return self.table("legacy_extract_lines")

    @property
    def aliases(self) -> DataFrame:
        return self.table("hospital_aliases")

    @property
    def labels(self) -> DataFrame:
        return self.table("indicator_labels")

    @property
    def reviews(self) -> DataFrame:
        return self.table("submission_reviews")

    @property
    def requests(self) -> DataFrame:
        return self.table("dashboard_requests")
