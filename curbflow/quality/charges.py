"""Reconciliation of metered trip totals against their itemized charges. Revenue reports rely on the total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.amounts import round_to_decimal
from curbflow.functions.parsing import as_amount, as_text
from curbflow.layouts import SOURCE_FILE_KEY

# Charges on top of the fare. Not every cab type or file has all of these columns.
ADDED_CHARGES = (
    "extra",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
)


def total_mismatches(rows: DataFrame) -> DataFrame:
    """Per file and meter vendor, count the totals above and below their itemized charges, and sum the difference.

    Accepts rows in the bronze schema or one tagged source table. Rows without a parseable fare and total are
    skipped; a missing or unparseable added charge counts as 0.
    """
    dtypes = dict(rows.dtypes)

    def to_cents(column: str) -> str:
        return f"rint(CAST({as_amount(column, dtypes[column])} AS DOUBLE) * 100)"

    charges = [
        to_cents("fare_amount"),
        *(f"coalesce({to_cents(name)}, 0)" for name in ADDED_CHARGES if name in dtypes),
    ]
    differences = rows.selectExpr(
        *SOURCE_FILE_KEY,
        f"{as_text('vendorid', dtypes['vendorid'])} AS vendor_id",
        f"{to_cents('total_amount')} - ({' + '.join(charges)}) AS gap",
    )
    return (
        differences.groupBy(*SOURCE_FILE_KEY, "vendor_id")
        .agg(
            F.expr("count(gap) AS checked_rows"),
            F.expr("count_if(gap > 0) AS overstated_rows"),
            F.expr("count_if(gap < 0) AS understated_rows"),
            round_to_decimal(F.expr("sum(gap) / 100"), 2).alias("net_gap"),
        )
        .filter("checked_rows > 0")
    )
