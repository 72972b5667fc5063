"""Declared schemas and typed loading of the library's tables.

A table lives at ``<root>/<name>.parquet``.  Reading with a declared schema
means a job fails fast on a drifted file instead of silently re-typing a
column, and lets Parquet skip footer-driven schema merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_QUESTION = T.StructType([
    T.StructField("question", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("answer_vec", T.ArrayType(T.FloatType())),
    T.StructField("keyword_vecs", T.ArrayType(T.ArrayType(T.FloatType()))),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    # marketplace
    "shop_categories": _schema(("category_id", T.IntegerType()),
                               ("category_name", T.StringType())),
    "sellers": _schema(("seller_id", T.LongType()), ("seller_name", T.StringType()),
                       ("origin", T.StringType())),
    "product_catalog": _schema(("product_id", T.LongType()), ("product_name", T.StringType()),
                               ("price", MONEY), ("cogs", MONEY),
                               ("category_id", T.IntegerType())),
    "shoppers": _schema(("customer_id", T.LongType()), ("first_name", T.StringType()),
                        ("last_name", T.StringType()), ("state", T.StringType()),
                        ("registered_on", T.DateType())),
    "order_headers": _schema(("order_id", T.LongType()), ("order_date", T.DateType()),
                             ("customer_id", T.LongType()), ("seller_id", T.LongType()),
                             ("order_status", T.StringType())),
    "order_lines": _schema(("order_item_id", T.LongType()), ("order_id", T.LongType()),
                           ("product_id", T.LongType()), ("quantity", T.IntegerType()),
                           ("price_per_unit", MONEY)),
    "payments": _schema(("payment_id", T.LongType()), ("order_id", T.LongType()),
                        ("payment_date", T.DateType()), ("payment_status", T.StringType())),
    "shipments": _schema(("shipping_id", T.LongType()), ("order_id", T.LongType()),
                         ("shipping_date", T.DateType()), ("return_date", T.DateType()),
                         ("shipping_providers", T.StringType()),
                         ("delivery_status", T.StringType())),
    # recruiting
    "resumes": _schema(("doc_id", T.LongType()), ("file_name", T.StringType()),
                       ("uploaded_at", TS), ("target_role", T.StringType()),
                       ("text", T.StringType())),
    "applications": _schema(("doc_id", T.LongType()), ("file_name", T.StringType()),
                            ("uploaded_at", TS), ("target_role", T.StringType()),
                            ("text", T.StringType())),
    "job_roles": _schema(("role", T.StringType()), ("description", T.StringType()),
                         ("questions", T.ArrayType(_QUESTION))),
    "interview_events": _schema(("event_id", T.LongType()), ("session_id", T.StringType()),
                                ("kind", T.StringType()), ("ts", TS), ("received_at", TS),
                                ("role", T.StringType()), ("doc_id", T.LongType()),
                                ("question_index", T.IntegerType()),
                                ("transcript", T.StringType()),
                                ("answer_vec", T.ArrayType(T.FloatType()))),
    # cash-machine ledger
    "ledger_txns": _schema(("event_id", T.LongType()), ("account_id", T.LongType()),
                           ("ts", TS), ("kind", T.StringType()), ("amount", T.LongType()),
                           ("received_at", TS)),
    # staff register
    "departments": _schema(("department_id", T.LongType()), ("department_name", T.StringType()),
                           ("location_id", T.LongType()), ("street_address", T.StringType()),
                           ("city", T.StringType())),
    "employees": _schema(("employee_id", T.LongType()), ("first_name", T.StringType()),
                         ("last_name", T.StringType()), ("email", T.StringType()),
                         ("phone", T.StringType()), ("hire_date", T.DateType()),
                         ("job_id", T.LongType()), ("job_title", T.StringType()),
                         ("salary", MONEY), ("commission_pct", T.DecimalType(4, 2)),
                         ("manager_id", T.LongType()), ("department_id", T.LongType())),
    # card business
    "card_clients": _schema(("client_id", T.LongType()), ("attrition_flag", T.StringType()),
                            ("age", T.IntegerType()), ("card_category", T.StringType()),
                            ("income_band", T.StringType()), ("months_on_book", T.IntegerType()),
                            ("months_inactive", T.IntegerType()), ("contacts", T.IntegerType()),
                            ("credit_limit", MONEY), ("balance", MONEY),
                            ("purchases", T.IntegerType()), ("spend", MONEY)),
    # warehouse star schema
    "region": _schema(("r_regionkey", T.IntegerType()), ("r_name", T.StringType())),
    "nation": _schema(("n_nationkey", T.IntegerType()), ("n_name", T.StringType()),
                      ("n_regionkey", T.IntegerType())),
    "customer": _schema(("c_custkey", T.LongType()), ("c_name", T.StringType()),
                        ("c_nationkey", T.IntegerType()), ("c_acctbal", T.DoubleType()),
                        ("c_mktsegment", T.StringType())),
    "lineitem": _schema(("l_orderkey", T.LongType()), ("l_partkey", T.LongType()),
                        ("l_suppkey", T.LongType()), ("l_linenumber", T.IntegerType()),
                        ("l_quantity", T.DoubleType()), ("l_extendedprice", T.DoubleType()),
                        ("l_discount", T.DoubleType()), ("l_tax", T.DoubleType()),
                        ("l_returnflag", T.StringType()), ("l_linestatus", T.StringType()),
                        ("l_shipdate", TS)),
    "events": _schema(("event_id", T.LongType()), ("ts", TS), ("user_id", T.LongType()),
                      ("event_type", T.StringType()), ("value", T.DoubleType()),
                      ("props", T.StringType())),
    "embeddings": _schema(("vec_id", T.LongType()), ("embedding", T.ArrayType(T.FloatType())),
                          ("label", T.IntegerType())),
}

MARKETPLACE = ("shop_categories", "sellers", "product_catalog", "shoppers",
               "order_headers", "order_lines", "payments", "shipments")

# Foreign keys of the marketplace: (child table, column, parent table, parent key).
MARKETPLACE_FOREIGN_KEYS = (
    ("product_catalog", "category_id", "shop_categories", "category_id"),
    ("order_headers", "customer_id", "shoppers", "customer_id"),
    ("order_headers", "seller_id", "sellers", "seller_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "product_catalog", "product_id"),
    ("payments", "order_id", "order_headers", "order_id"),
    ("shipments", "order_id", "order_headers", "order_id"),
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (inferred if it has none)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).order_lines`` reads on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.root, name)
        return self._cache[name]


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None
                ) -> DataFrame:
    """The table as a file stream with its declared schema.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is picked out of ``root`` with a file-name filter.
    ``max_files`` bounds the files per micro-batch.
    """
    path = table_path(root, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
