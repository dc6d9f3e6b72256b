"""Set up the stored tables of the market database from nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import QUOTES, SCHEMAS, MarketData
from ..sources.workspace import KeyViolation, Workspace
from .companies import COMPANY_COLUMNS, COMPANY_KEY, clean_markets, company_master_split
from .quotes import NULL_SECTOR_TABLE, QUOTE_KEY, current_quotes_of, null_sector_quotes_of

MARKET_TABLE = "stock_mkt"
COMPANY_TABLE = "company_list"

#: Columns and types of the tables, in the order in which they are filled.
TABLES = {
    MARKET_TABLE: "stock_mkt_name string",
    COMPANY_TABLE: ", ".join(f"{c} string" for c in COMPANY_COLUMNS),
    QUOTES: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[QUOTES]),
    NULL_SECTOR_TABLE: "ticker string, date date, company_name string, mkt_cap_usd double, adj_open float, "
                       "adj_high float, adj_low float, adj_close float, adj_volume double",
}


def rebuild_database(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Declare every table, fill them in order, check them, and list their columns and rows.

    Each table's rows are stored aside under its declared columns and types, and
    replace the table of an earlier run once its key holds.  So a second run doubles
    nothing, and a failed one leaves earlier tables in use.  Keys that repeat or are
    null, and companies of an unknown market, end the job.
    """
    ws, md = workspace or Workspace(spark), MarketData(spark, data_dir)
    for name, columns in TABLES.items():
        if not ws.exists(name):
            ws.create(name, T.StructType.fromDDL(columns))

    def fill(name: str, rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
        declared = T.StructType.fromDDL(TABLES[name])
        return ws.write(rows.select(*[F.col(f.name).cast(f.dataType) for f in declared]), name, key=key)

    markets = fill(MARKET_TABLE, clean_markets(md.markets), ("stock_mkt_name",))
    firms = company_master_split(md.listings, markets)[0]
    if firms.join(markets, "stock_mkt_name", "left_anti").limit(1).count():
        raise KeyViolation(f"{COMPANY_TABLE}: a company's market is not in {MARKET_TABLE}")
    companies = fill(COMPANY_TABLE, firms, COMPANY_KEY)
    quotes = fill(QUOTES, current_quotes_of(md.quotes), QUOTE_KEY)
    fill(NULL_SECTOR_TABLE, null_sector_quotes_of(companies, quotes), QUOTE_KEY)

    made = None
    for name, columns in TABLES.items():
        fields = F.array(*[F.struct(F.lit(k).alias("position"), F.lit(f.name).alias("column_name"),
                                    F.lit(f.dataType.simpleString()).alias("data_type"))
                           for k, f in enumerate(T.StructType.fromDDL(columns), 1)])
        rows = (ws.read(name).agg(F.count("*").alias("n_rows")).withColumn("field", F.explode(fields))
                .select(F.lit(name).alias("table_name"), "field.*", "n_rows"))
        made = rows if made is None else made.unionByName(rows)
    return made
