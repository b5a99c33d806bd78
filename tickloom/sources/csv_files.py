"""CSV readers and writers for the desk's watchlist, the broker's contracts and the vendor's scrips.

Strings round-trip unchanged, except that empty strings are read back as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when
from pyspark.sql.types import StructField, StructType

from tickloom.functions.columns import alias_columns
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.schemas import SCHEMAS

# CSV header to column name mappings for the broker's contract and index files and the vendor's scrip file.
CONTRACT_HEADER = {
    "Exch": "exch",
    "Token": "token",
    "Symbol": "symbol",
    "Trading Symbol": "trading_symbol",
    "Instrument Type": "instrument_type",
    "Option Type": "option_type",
    "Strike Price": "strike_price",
    "Expiry Date": "expiry_date",
    "Lot Size": "lot_size",
}
INDEX_HEADER = {"exch": "exch", "token": "token", "symbol": "symbol"}
SCRIP_HEADER = {
    "tradingSymbol": "trading_symbol",
    "exchange": "exchange",
    "instrument": "instrument",
    "name": "name",
    "expiryDate": "expiry_date",
    "strikePrice": "strike_price",
}

# Line separator for the files written by this module.
LINE_END = "\n"

_INDEX_PARTITION_DIR = "exchange=INDICES"
_READ_OPTIONS = {"escape": '"', "multiLine": True}
# Multiline CSV files are not splittable (one task reads each file), so cap the records per file.
_WRITE_OPTIONS = {
    "escape": '"',
    "quoteAll": True,
    "lineSep": LINE_END,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}


def _read_with_header(
    spark: SparkSession, paths: list[str], table: str, header_map: dict[str, str]
) -> DataFrame:
    """Read CSV files using the table's declared types. A mismatched header or malformed record fails the job."""
    table_schema = StructType.fromDDL(SCHEMAS[table])
    csv_schema = StructType(
        [
            StructField(header, table_schema[name].dataType)
            for header, name in header_map.items()
        ]
    )
    reader = spark.read.options(
        **_READ_OPTIONS, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(csv_schema).csv(paths).toDF(*header_map.values())


def write_watchlist(watchlist: DataFrame, path: str) -> None:
    """Write headerless ``symbol,lots`` CSV files whose names sort in line order."""
    watchlist.orderBy("line_no").select("symbol", "lots").write.options(
        **_WRITE_OPTIONS
    ).csv(path)


def read_watchlist(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a headerless ``symbol,lots`` file, or a directory of them, skipping blank lines.

    ``line_no`` is a struct of file name and position that sorts in line order. If ``line_sep`` is omitted, it is
    inferred from each file's first line break, which is unreliable if that break is inside a quoted symbol.
    """
    raw_df = (
        spark.read.options(**_READ_OPTIONS)
        .schema("symbol string, lots string")
        .csv(path, lineSep=line_sep)
    )
    line_position = struct(
        col("_metadata.file_name"), monotonically_increasing_id().alias("place")
    )
    return raw_df.select(line_position.alias("line_no"), "symbol", "lots")


def exchange_partition_value() -> Column:
    """Return a contract's partition value: its exchange code, or OTHER if the code is invalid."""
    return when(col("exch").rlike(r"^([A-Z]{3}|INDICES)\z"), col("exch")).otherwise(
        "OTHER"
    )


def write_contract_files(contracts: DataFrame, base_dir: str) -> None:
    """Write contracts as CSV partitioned by ``exchange=<code>``. Index files have only three columns."""
    is_index = col("exch") == "INDICES"
    non_index_df = contracts.filter(~is_index).select(
        *alias_columns({**CONTRACT_HEADER, "exchange": exchange_partition_value()})
    )
    non_index_df.write.options(**_WRITE_OPTIONS, header=True).partitionBy(
        "exchange"
    ).csv(base_dir)
    index_df = contracts.filter(is_index).select(*alias_columns(INDEX_HEADER))
    index_df.write.options(**_WRITE_OPTIONS, header=True).csv(
        f"{base_dir}/{_INDEX_PARTITION_DIR}"
    )


def read_contract_files(
    spark: SparkSession, base_dir: str, exchanges: list[str] | None = None
) -> DataFrame:
    """Read and union the partitions for the given exchanges, or all partitions by default."""
    if exchanges:
        partition_dirs = [f"exchange={code}" for code in exchanges]
    else:
        partition_dirs = [
            name
            for name in FileSystem(spark, base_dir).children(base_dir)
            if "=" in name
        ]
    if not partition_dirs:
        raise FileNotFoundError(f"no contract files in {base_dir}")
    non_index_paths = [
        f"{base_dir}/{name}" for name in partition_dirs if name != _INDEX_PARTITION_DIR
    ]
    index_paths = [
        f"{base_dir}/{name}" for name in partition_dirs if name == _INDEX_PARTITION_DIR
    ]
    return _read_with_header(
        spark, non_index_paths, "contract_master", CONTRACT_HEADER
    ).unionByName(
        _read_with_header(spark, index_paths, "contract_master", INDEX_HEADER),
        allowMissingColumns=True,
    )


def write_scrip_file(scrips: DataFrame, path: str) -> None:
    scrips.select(*alias_columns(SCRIP_HEADER)).write.options(
        **_WRITE_OPTIONS, header=True
    ).csv(path)


def read_scrip_file(spark: SparkSession, path: str) -> DataFrame:
    return _read_with_header(spark, [path], "scrip_master", SCRIP_HEADER)
