"""Row checks with a per-rule error policy, and form field rules.

A load checks each row against an ordered list of rules. The first failing rule
names the row's ``reason``. Rules either *abort* (one such row stops the whole
file) or *skip* (the row alone is rejected). The file-level decision is an
aggregate per file joined back, not a window, so one very large file is still
split across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    reason: str
    fails: Column
    aborts: bool = True


def first_failure(rules: list[Rule]) -> Column:
    """The reason of the first failing rule, or NULL."""
    expr = None
    for rule in rules:
        cond = F.coalesce(rule.fails, F.lit(False))
        expr = F.when(cond, F.lit(rule.reason)) if expr is None else expr.when(cond, F.lit(rule.reason))
    return expr


def apply_policy(rows: DataFrame, rules: list[Rule], group: str = "file_name",
                 with_status: bool = True) -> DataFrame:
    """Add ``reason``, ``status`` ('accepted', 'rejected' or 'aborted') and ``aborting``.

    A row with a reason is 'rejected'. The other rows of a ``group`` that holds a
    row with an aborting reason are 'aborted'; the rest are 'accepted'. Without
    ``with_status`` the status is left NULL and the per-group step is skipped, for
    callers that aggregate ``reason`` and ``aborting`` themselves.
    """
    aborting = [r.reason for r in rules if r.aborts]
    checked = (rows.withColumn("reason", first_failure(rules))
               .withColumn("aborting", F.coalesce(F.col("reason").isin(*aborting), F.lit(False))
                           if aborting else F.lit(False)))
    if not with_status:
        return checked.withColumn("status", F.lit(None).cast("string"))
    stopped = (checked.where("aborting").select(group).distinct()
               .withColumn("_group_aborted", F.lit(True)))
    return (checked.join(stopped, group, "left")
            .withColumn("status", F.when(F.col("reason").isNotNull(), "rejected")
                        .when(F.col("_group_aborted"), "aborted").otherwise("accepted"))
            .drop("_group_aborted"))


def broken_rules(rules: dict[str, Column]) -> Column:
    """All broken rule names of a row as array<string>, in rule order (empty when none)."""
    return F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in rules.items()]),
                    lambda x: x.isNotNull())


def text_length_between(c: Column, low: int, high: int) -> Column:
    """Broken when the text is missing or its length is outside [low, high]."""
    return c.isNull() | (F.length(c) < low) | (F.length(c) > high)


def below(c: Column, minimum) -> Column:
    """Broken when the number is missing or below the minimum."""
    return c.isNull() | (c < F.lit(minimum))


def not_flag(c: Column) -> Column:
    """Broken when the value is not 'Y' or 'N'."""
    return c.isNull() | ~c.isin("Y", "N")

