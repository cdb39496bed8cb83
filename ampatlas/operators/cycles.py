"""Distributed list ranking by pointer jumping (Wyllie, 1979), so that no task has to traverse an entire list."""

from pyspark.sql import DataFrame

from ampatlas.operators.joins import broadcast_if_small, estimate_row_bytes
from ampatlas.storage.scratch import stage

# Jumps chained per iteration. This halves the number of staged tables compared with plain pointer doubling.
_POINTER_JUMPS = 4


def rank_cycles(
    successors: DataFrame, link_count: int, max_cycle_length: int
) -> DataFrame:
    """Label each ``link`` with its ``cycle`` (the minimum link ID in it) and the number of ``steps`` to that link.

    ``successors`` is a materialized table of ``link_count`` rows, in which every link is the ``next`` of exactly one
    link. No cycle may exceed ``max_cycle_length``. Each link tracks the minimum ID in the span up to its pointer, and
    each iteration quadruples that span. All joins are one-to-one, so they cannot be skewed.
    """
    spans = successors.selectExpr("link", "next", "link AS cycle", "0L AS steps")
    span_length = 1
    while span_length < max_cycle_length:
        next_spans = spans.selectExpr(
            "link AS next", "next AS beyond", "(cycle, steps) AS best"
        )
        next_spans = broadcast_if_small(
            next_spans, 2 * link_count * estimate_row_bytes(spans)
        )
        for jump in range(1, _POINTER_JUMPS):
            spans = spans.join(next_spans, "next").selectExpr(
                "link",
                "beyond AS next",
                "least(cycle, best.cycle) AS cycle",
                f"if(best.cycle < cycle, best.steps + {jump * span_length}, steps) AS steps",
            )
        spans = stage(spans)
        span_length = span_length * _POINTER_JUMPS
    return spans.drop("next")
