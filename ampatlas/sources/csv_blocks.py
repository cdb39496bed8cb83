"""Read CSV files of any size block by block, with support for line breaks in quoted fields.

A task cannot tell whether its block starts inside quotes, so each line is evaluated for both cases, yielding a
state transition function. These transitions are composed within each block, and a prefix scan over a file's blocks
resolves each block's actual start state (Ladner and Fischer, 1980). Most blocks have one record per line, and their
lines are never shuffled. Only the lines of the remaining blocks, flagged ``tangled``, are reassembled into records.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ampatlas.functions import parsing
from ampatlas.operators.joins import lookup_join, total_bytes_sql
from ampatlas.operators.summaries import aggregate
from ampatlas.sources.tables import max_row_bytes
from ampatlas.storage.scratch import stage, stage_observed

_BLOCK_KEYS = ["file_name", "block"]
_BLOCK_WINDOW = "OVER (PARTITION BY file_name ORDER BY block)"
_LINE_WINDOW = "OVER (PARTITION BY file_name, block ORDER BY line_id)"


class CsvRecords(NamedTuple):
    """The ``header`` and error (``fault``) of each non-empty file, and each data ``record`` with its ``record_no``."""

    files: DataFrame
    records: DataFrame


def _read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read all lines and flag whether each ends inside quotes, for both possible start states.

    Within each ``block`` of a file, ``line_id`` numbers all lines and ``filled_id`` numbers the non-blank ones.
    """
    lines = spark.read.text(
        str(folder), lineSep="\n", pathGlobFilter=pattern
    ).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line",
    )
    ends_quoted_from_inside = parsing.ends_inside_quotes("""('"' || line)""")
    annotated_lines = lines.selectExpr(
        "*",
        "monotonically_increasing_id() AS line_id",
        rf"if(line RLIKE r'[^ \t\r{parsing.BYTE_ORDER_MARK}]', monotonically_increasing_id(), NULL) AS filled_id",
        f"{parsing.ends_inside_quotes('line')} AS from_outside",
        f"""NOT contains(line, '"') OR {ends_quoted_from_inside} AS from_inside""",
    )
    # The ids depend on how blocks are packed into tasks, so materialise them to keep them stable.
    return stage(annotated_lines)


def _compose_transitions(transitions: DataFrame, window: str) -> DataFrame:
    """Replace each state transition with the composition of all transitions up to and including it.

    A transition preserves, flips or sets the state, so only the last one that sets it and any later flips matter.
    """
    flip_count = f"count_if(from_outside AND NOT from_inside) {window} AS flips"
    last_set = f"last(if(from_outside = from_inside, int(from_outside) + flips, NULL), true) {window} AS setting"
    other_columns = [
        name
        for name in transitions.columns
        if name not in ("from_outside", "from_inside")
    ]
    return (
        transitions.selectExpr("*", flip_count)
        .selectExpr("*", last_set)
        .selectExpr(
            *other_columns,
            "(coalesce(setting, 0) + flips) % 2 = 1 AS from_outside",
            "(coalesce(setting, 1) + flips) % 2 = 1 AS from_inside",
        )
    )


def _compute_block_states(lines: DataFrame) -> DataFrame:
    """Compute whether each block ``starts_inside`` quotes, needs record reassembly (``tangled``) and ``is_utf8``."""
    sets_state_filter = "FILTER (WHERE from_outside = from_inside)"
    blocks = aggregate(
        lines,
        _BLOCK_KEYS,
        last_set=f"coalesce(max(line_id) {sets_state_filter}, -1)",
        set_to=f"max_by(from_outside, line_id) {sets_state_filter}",
        flipping="collect_list(line_id) FILTER (WHERE from_outside AND NOT from_inside)",
        # A bare carriage return also terminates a record, so one line may contain several records.
        tangled=r"any(from_outside OR line RLIKE r'\r(?!\z)')",
        is_utf8="every(is_valid_utf8(line))",
    )
    is_flipped = "(size(filter(flipping, id -> id > last_set)) % 2 = 1)"
    outside, inside = (
        f"coalesce(set_to, {start_state}) != {is_flipped}"
        for start_state in ("false", "true")
    )
    transitions = blocks.selectExpr(
        *_BLOCK_KEYS,
        "tangled",
        "is_utf8",
        f"{outside} AS from_outside",
        f"{inside} AS from_inside",
    )
    composed = _compose_transitions(transitions, _BLOCK_WINDOW)
    block_states = composed.selectExpr(
        "*", f"lag(from_outside, 1, false) {_BLOCK_WINDOW} AS starts_inside"
    )
    return block_states.selectExpr(
        *_BLOCK_KEYS, "starts_inside", "tangled OR starts_inside AS tangled", "is_utf8"
    )


def _add_record_start(lines: DataFrame) -> DataFrame:
    """Add ``starts`` to each line of the ``tangled`` blocks: the block and id of its record's first line."""
    prev_state = f"coalesce(lag(if(starts_inside, from_inside, from_outside)) {_LINE_WINDOW}, starts_inside)"
    record_start = (
        f"max(if(continues, NULL, (block, line_id))) {_LINE_WINDOW} AS starts"
    )
    lines = _compose_transitions(lines, _LINE_WINDOW).selectExpr(
        "*", f"{prev_state} AS continues"
    )
    lines = stage(lines.selectExpr(*_BLOCK_KEYS, "line_id", "line", record_start))
    window = "OVER (PARTITION BY file_name ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prev_starts = aggregate(lines, _BLOCK_KEYS, starts="max(starts)").selectExpr(
        *_BLOCK_KEYS, f"max(starts) {window} AS carried"
    )
    joined = lookup_join(lines, stage(prev_starts), _BLOCK_KEYS, ["line_id"])
    return joined.selectExpr(
        "file_name", "line_id", "line", "coalesce(starts, carried) AS starts"
    )


def _assemble_multiline_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records of ``tangled`` blocks, each assigned to its start block, and files with oversized records."""
    lines = _add_record_start(lines)
    record_keys = ["file_name", "starts"]
    sizes = aggregate(lines, record_keys, size="sum(octet_length(line) + 1)")
    oversized = stage(
        sizes.filter(f"size > {max_row_bytes(lines.sparkSession)}")
        .select("file_name")
        .distinct()
    )
    text = r"array_join(sort_array(collect_list((line_id, line))).line, '\n')"
    joined = aggregate(
        lookup_join(lines, oversized, ["file_name"], ["line_id"], "left_anti"),
        record_keys,
        text=text,
    )
    records = joined.selectExpr(
        "*", "starts.*", f"posexplode({parsing.csv_records('text')}) AS (place, record)"
    )
    window = "OVER (PARTITION BY file_name, block ORDER BY line_id, place)"
    return (
        stage(
            records.selectExpr(
                *_BLOCK_KEYS, f"bigint(row_number() {window}) AS filled_id", "record"
            )
        ),
        oversized,
    )


def read_records(spark: SparkSession, folder: str, pattern: str) -> CsvRecords:
    """Split the files in a folder that match a glob into records, numbered from 0 after the header."""
    lines = _read_lines(spark, folder, pattern)
    blocks = _compute_block_states(lines)
    blocks, metrics = stage_observed(
        blocks, tangled="count_if(tangled)", size=total_bytes_sql(blocks)
    )
    file_errors = aggregate(
        blocks, ["file_name"], fault="if(every(is_utf8), NULL, 'not UTF-8')"
    )

    def lines_to_records(df: DataFrame) -> DataFrame:
        return df.filter("filled_id IS NOT NULL").selectExpr(
            *_BLOCK_KEYS, "filled_id", r"btrim(line, '\r') AS record"
        )

    records = lines_to_records(lines)
    if metrics["tangled"]:
        flagged_lines = lookup_join(
            lines, blocks, _BLOCK_KEYS, ["line_id"], lookup_bytes=metrics["size"]
        )
        reassembled, oversized = _assemble_multiline_records(
            flagged_lines.filter("tangled")
        )
        records = lines_to_records(flagged_lines.filter("NOT tangled")).union(
            reassembled
        )
        file_errors = file_errors.union(
            oversized.selectExpr("file_name", "'a record is too large to read'")
        )

    counts = aggregate(
        records,
        _BLOCK_KEYS,
        records="count(*)",
        first_id="min(filled_id)",
        head="min_by(record, filled_id)",
    )
    offset_expr = f"sum(records) {_BLOCK_WINDOW} - records - first_id - 1 AS shift"
    offsets = stage(counts.selectExpr(*_BLOCK_KEYS, offset_expr, "head"))
    numbered = lookup_join(
        records,
        offsets.drop("head"),
        _BLOCK_KEYS,
        ["filled_id"],
        lookup_bytes=metrics["size"],
    )
    files = file_errors.unionByName(offsets, allowMissingColumns=True)
    return CsvRecords(
        aggregate(
            files,
            ["file_name"],
            header=f"min_by({parsing.strip_bom('head')}, block)",
            fault="max(fault)",
        ),
        numbered.selectExpr(
            "file_name", "filled_id + shift AS record_no", "record"
        ).filter("record_no >= 0"),
    )
