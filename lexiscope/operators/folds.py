"""Order-dependent folds expressed as order-independent aggregates.

"The last value that passes a test, in a given order" is the maximum, over the rows that pass, of a
struct that leads with the ordering column. max over structs is a mergeable aggregate, so the fold
runs partially in every task and no group is ever sorted or collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from lexiscope.functions import is_resolved_label


def last_valid(value: Column, valid: Column, order: Column, default: str = "") -> Column:
    """Aggregate: the value of the greatest-ordered row where valid holds, else default."""
    best = F.max(F.when(valid, F.struct(order.alias("o"), value.alias("v"))))
    return F.coalesce(best["v"], F.lit(default))


def sorted_set_string(value: Column, valid: Column, sep: str = "; ") -> Column:
    """Aggregate: distinct valid values, sorted in code-point order and joined; '' when none."""
    return F.array_join(F.array_sort(F.collect_set(F.when(valid, value))), sep)


def non_empty(c: Column) -> Column:
    return F.coalesce(c != F.lit(""), F.lit(False))


def enrichment_folds(order: Column, wd: Column, wd_label: Column, egids_label: Column,
                     ws_label: Column, family_label: Column) -> list[Column]:
    """The five enrichment columns of one code's bindings, in the given binding order.

    wd_qid is the tail of the entity URI and wd_label any non-empty label; status and family must be
    resolved labels (non-empty, not a URI); writing systems are the sorted set of resolved labels.
    """
    from lexiscope.functions import uri_tail
    qid = uri_tail(wd)
    return [
        last_valid(qid, non_empty(qid), order).alias("wd_qid"),
        last_valid(wd_label, non_empty(wd_label), order).alias("wd_label"),
        last_valid(egids_label, is_resolved_label(egids_label), order).alias("egids_status"),
        sorted_set_string(ws_label, is_resolved_label(ws_label)).alias("writing_systems"),
        last_valid(family_label, is_resolved_label(family_label), order).alias("language_family"),
    ]
