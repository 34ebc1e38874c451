"""Follow a chain of foreign keys through any schema to extract or delete a referentially consistent subset."""

from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from tenantferry.functions.matching import FOLDED, Matching
from tenantferry.operators.joins import comparison_key, distinct_keys, lookup_join
from tenantferry.operators.sizes import is_small
from tenantferry.sources.scratch import freeze


class CascadeStep(NamedTuple):
    """One table in a chain: ``entered_by`` is its join key to the previous table, and ``left_by`` to the next."""

    rows: DataFrame
    entered_by: str
    left_by: str | None = None


def _join_step(
    step: CascadeStep, keys_df: DataFrame, how: str, match: Matching
) -> DataFrame:
    return lookup_join(
        step.rows, keys_df, how, key=comparison_key(step.rows, step.entered_by, match)
    )


def _propagate_join_keys(
    root_df: DataFrame,
    root_column: str,
    steps: Mapping[str, CascadeStep],
    match: Matching,
) -> list[DataFrame]:
    """Return the incoming join keys for each table in the chain."""
    chain = list(steps.values())
    if not chain or any(step.left_by is None for step in chain[:-1]):
        raise ValueError(
            "a chain needs tables, and all but the last must say by which column they are left"
        )

    def get_join_keys(
        step: CascadeStep, upstream_df: DataFrame, column: str
    ) -> DataFrame:
        # Materialize the keys for a large table so its joins do not each recompute all upstream joins.
        keys_df = distinct_keys(upstream_df, column, match)
        return keys_df if is_small(step.rows) else freeze(keys_df)

    key_sets = [get_join_keys(chain[0], root_df, root_column)]
    for step, next_step in pairwise(chain):
        key_sets.append(
            get_join_keys(
                next_step,
                _join_step(step, key_sets[-1], "left_semi", match),
                step.left_by,
            )
        )
    return key_sets


def semi_join_chain(
    root_df: DataFrame,
    root_column: str,
    steps: Mapping[str, CascadeStep],
    match: Matching = FOLDED,
) -> dict[str, DataFrame]:
    """Semi-join each table to the matched rows of the previous table. Rows are never duplicated."""
    step_keys = zip(steps, _propagate_join_keys(root_df, root_column, steps, match))
    return {
        name: _join_step(steps[name], keys_df, "left_semi", match)
        for name, keys_df in step_keys
    }


def cascade_delete(
    root_df: DataFrame,
    root_column: str,
    steps: Mapping[str, CascadeStep],
    match: Matching = FOLDED,
) -> dict[str, DataFrame]:
    """Return each table after a cascading delete. Rows with null or orphaned foreign keys are kept."""
    step_keys = zip(steps, _propagate_join_keys(root_df, root_column, steps, match))
    return {
        name: _join_step(steps[name], keys_df, "left_anti", match)
        for name, keys_df in step_keys
    }
