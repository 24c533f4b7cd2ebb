"""Reading messy delimited text under a declared layout: preamble lines, padded fields, null tokens, thousands
separators, short dates, CR LF endings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TextField:
    """How a column is written: its type, the pattern of a date, the mark between thousands of a number."""

    name: str
    kind: str
    date_format: str | None = None
    thousands: str = ""

    def value(self, text: Column) -> Column:
        """The typed value of a field's text; text that does not fit the type fails the job."""
        if self.date_format:
            return F.to_date(text, self.date_format)
        return (F.replace(text, F.lit(self.thousands), F.lit("")) if self.thousands else text).cast(self.kind)


def null_token(field: Column, token: str = "NULL") -> Column:
    """Trimmed field text, null for the null token or an empty field."""
    text = F.trim(field)
    return F.when((text != token) & (text != ""), text)


def read_irregular(spark: SparkSession, path: str, fields: list[TextField], first_pattern: str, sep: str) -> DataFrame:
    """Typed rows of the text files in ``path``, one per data line, with the columns of ``fields``.

    A data line has at least as many fields as declared, and its first one fits ``first_pattern`` as a
    whole. All others are preamble or header lines, wherever they stand, so no task needs to number the
    lines of a file. Any line ending will do.
    """
    lines = spark.read.schema("value STRING").text(path)
    texts = lines.select(F.split("value", sep, -1).alias("texts"))
    data = texts.where((F.size("texts") >= len(fields)) & F.trim(F.get("texts", F.lit(0))).rlike(rf"\A(?:{first_pattern})\z"))
    return data.select(*(f.value(null_token(F.get("texts", F.lit(i)))).alias(f.name) for i, f in enumerate(fields)))


# Months such as 1971-04 become the first day of the month.
MONTHLY_RATES = [TextField("date", "date", "yyyy-MM"), TextField("fed_fund_rate", "double"), TextField("average_30_year_mortgage_rate", "double")]
# Dates such as 3/31/17, amounts such as 3,615.17.
ORDER_LEDGER = [TextField("orderid", "bigint"), TextField("orderdate", "date", "M/d/yy"), TextField("shippeddate", "date", "M/d/yy"),
                TextField("freight", "decimal(18,2)", thousands=",")]


def read_monthly_rates(spark: SparkSession, path: str) -> DataFrame:
    """Monthly rates from comma-separated text."""
    return read_irregular(spark, path, MONTHLY_RATES, "[0-9]{4}-[0-9]{2}", ",")


def read_order_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Orders with their dates and freight from a tab-separated ledger; two-digit years are those from 2000."""
    return read_irregular(spark, path, ORDER_LEDGER, "[0-9]+", "\t")
