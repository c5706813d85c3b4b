"""Default legend and ticker map, used when a data folder does not provide its own."""

from pyspark.sql import DataFrame, SparkSession

from tenderfx.operators.quotes import FALLBACK, PRIMARY
from tenderfx.operators.rate_layouts import LOCAL_CURRENCIES
from tenderfx.sources.tables import SCHEMAS

# Maps each known publisher's export file to its country.
PUBLISHER_COUNTRIES = {
    "3_main.csv": "Zambia",
    "13_main.csv": "Kenya",
    "64_main.csv": "Nigeria",
    "85_main.csv": "Ghana",
    "86_main.csv": "Nigeria",
    "103_main.csv": "Nigeria",
    "104_main.csv": "Nigeria",
    "106_main.csv": "Nigeria",
    "107_main.csv": "Nigeria",
    "116_main.csv": "Nigeria",
    "118_main.csv": "Nigeria",
    "125_main.csv": "Nigeria",
    "127_main.csv": "Nigeria",
    "130_main.csv": "Uganda",
    "143_main.csv": "South Africa",
    "145_main.csv": "Rwanda",
    "147_main.csv": "Kenya",
    "152_main.csv": "Tanzania",
    "156_main.csv": "Liberia",
}

# The quote feed's ticker symbol format for each ticker role.
TICKER_FORMATS = {PRIMARY: "{}=X", FALLBACK: "USD{}=X"}


def build_default_legend(spark: SparkSession) -> DataFrame:
    """Build the lookup table that maps each known publisher's file to its country."""
    return spark.createDataFrame(
        list(PUBLISHER_COUNTRIES.items()), SCHEMAS["source_legend"]
    )


def build_default_ticker_map(spark: SparkSession) -> DataFrame:
    """Build a ticker map with a primary and a fallback ticker for each local currency."""
    tickers = [
        (ticker_format.format(currency), currency, role)
        for currency in LOCAL_CURRENCIES
        for role, ticker_format in TICKER_FORMATS.items()
    ]
    return spark.createDataFrame(tickers, SCHEMAS["ticker_map"])
