"""Parse population counts from census extracts: semicolon-delimited Latin-1 text with a preamble and a footer."""

from pyspark.sql import DataFrame

from ampatlas.functions.parsing import strip_whitespace, to_count
from ampatlas.operators.summaries import aggregate
from ampatlas.schemas import CENSUS_COUNTS
from ampatlas.sources.deliveries import Delivery
from ampatlas.sources.tables import UNREAD_REASON

PREAMBLE_LINES = 12


def read_census(files: DataFrame) -> Delivery:
    """Parse files into the census table's columns, excluding ``census_id`` and adding ``file_name`` and ``line_no``.

    A line after the preamble is a data row if its second field has the form ``code:name``. Any byte sequence is
    valid Latin-1, so readable files are never rejected.
    """
    lines_expr = r"split(decode(file_bytes, 'ISO-8859-1'), r'\r?\n')"
    lines = files.selectExpr(
        "file_name", f"posexplode_outer({lines_expr}) AS (line_no, line)"
    )
    is_data_row = f"line_no >= {PREAMBLE_LINES} AND line RLIKE '^[^;]*;[^;]*:'"
    rows = (
        lines.filter(is_data_row)
        .selectExpr("file_name", "line_no", "split(line, ';') AS fields")
        .selectExpr("*", "split(fields[1], ':', 2) AS place")
        .selectExpr(
            "file_name",
            "line_no + 1 AS line_no",
            f"{strip_whitespace('place[0]')} AS codigo_local_residencia",
            f"{strip_whitespace('place[1]')} AS local_de_residencia",
            *(
                f"{to_count(f'get(fields, {index})')} AS {name}"
                for index, name in enumerate(CENSUS_COUNTS, 2)
            ),
        )
    )
    file_stats = aggregate(
        lines, ["file_name"], records=f"count_if({is_data_row})", last_no="count(line)"
    )
    reason = f"if(last_no = 0, {UNREAD_REASON}, NULL) AS reason"
    return Delivery(
        rows, file_stats.selectExpr("*", "1L AS first_no", "0L AS skipped", reason)
    )
