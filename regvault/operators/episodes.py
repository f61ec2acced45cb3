"""Merge the spells (date intervals) of several datasets into one episode history per unit.

Spells are pre-aggregated before the shuffle, so a unit's window partition is bounded by the 16-bit
day range regardless of its number of spells. Intervals are never exploded into individual days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from regvault.functions.parsing import FIRST_DAY, LAST_DAY
from regvault.runtime.frames import aggregate_by
from regvault.runtime.scratch import materialize

_OPEN_STOP_DAY = LAST_DAY + 1
_N_LAYERS = (_OPEN_STOP_DAY - FIRST_DAY).bit_length() + 1


def merge_histories(spells: DataFrame, unit_keys: Sequence[str]) -> DataFrame:
    """Return one row per unit, episode and dataset (`name`) with a `value` during that episode.

    An episode is a maximal run of days in which the unit has at least one value and none of its
    values change. `episode_no` starts at 1, and `stop_day` is null for open-ended episodes.
    """
    runs = materialize(compute_value_runs(spells, [*unit_keys, "name"]))
    change_points = materialize(_find_change_points(runs, unit_keys))
    first_episodes = change_points.selectExpr(
        *unit_keys, "day AS first_day", "n_begun AS first_no"
    )
    last_episodes = change_points.selectExpr(
        *unit_keys, "day AS end_day", "n_begun - int(begins) AS last_no"
    )
    episodes = change_points.where("begins").selectExpr(
        *unit_keys,
        "n_begun AS episode_no",
        "day AS start_day",
        f"nullif(next_day - 1, {_OPEN_STOP_DAY}) AS stop_day",
    )
    return (
        runs.join(first_episodes, [*unit_keys, "first_day"])
        .join(last_episodes, [*unit_keys, "end_day"])
        .selectExpr(
            *unit_keys,
            "name",
            "value",
            "explode(sequence(first_no, last_no)) AS episode_no",
        )
        .join(episodes, [*unit_keys, "episode_no"])
        .select(*unit_keys, "episode_no", "start_day", "stop_day", "name", "value")
    )


def compute_value_runs(spells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's maximal runs of constant `value`, as intervals [`first_day`, `end_day`).

    Where spells overlap, the latest start takes precedence, with ties broken by the greatest value.
    Rows with a null value or start, or that stop before they start, are ignored.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY day, is_start"
    top_spells = ", ".join(
        f"""(last(IF(layer = {layer}, struct(leader), NULL), true)
            OVER ({window_spec} ROWS UNBOUNDED PRECEDING)).leader"""
        for layer in range(_N_LAYERS)
    )
    window_columns = [*keys, "day", "is_start"]
    return (
        _get_top_spell_per_layer(spells, keys)
        .selectExpr(
            *window_columns,
            f"greatest({top_spells}).value AS value",
            f"lead(day) OVER ({window_spec}) AS next_day",
        )
        .where("NOT next_day <=> day")
        .selectExpr(
            *window_columns, "value", f"lag(value) OVER ({window_spec}) AS old_value"
        )
        .where("NOT value <=> old_value")
        .selectExpr(
            *keys,
            "value",
            "day AS first_day",
            f"lead(day) OVER ({window_spec}) AS end_day",
        )
        .where("value IS NOT NULL")
    )


def _get_top_spell_per_layer(spells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest-precedence active spell, if any, per `layer` and boundary `day`.

    A spell's layer is the highest bit in which its first and last day differ, as in a centred
    interval tree. Spells in one layer either contain the centre of the same node or are disjoint.
    Before that centre, each newly started spell takes precedence. After it, whenever a spell ends,
    the top spell is the highest-precedence one among those that end later.
    """
    intervals = spells.selectExpr(
        *keys,
        "int(start_epoch_days) AS start",
        f"coalesce(int(stop_epoch_days), {_OPEN_STOP_DAY}) AS stop",
        "value",
    ).where("value IS NOT NULL AND start <= stop")
    differing_bits = f"(start - {FIRST_DAY}) ^ (stop - {FIRST_DAY})"
    boundaries = aggregate_by(
        intervals.selectExpr(
            "*", "stack(2, start, true, stop + 1, false) AS (day, is_start)"
        ),
        [
            *keys,
            f"IF(start = stop, 0, length(bin({differing_bits}))) AS layer",
            "day",
            "is_start",
        ],
        "max(struct(start, value)) AS spell",
    )
    tree_node = f"layer, shiftright(spell.start - {FIRST_DAY}, layer)"
    top_remaining_spell = f"""max(spell) OVER (PARTITION BY {", ".join(keys)}, {tree_node}, is_start
        ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return boundaries.repartition(*keys).selectExpr(
        "*", f"IF(is_start, spell, {top_remaining_spell}) AS leader"
    )


def _find_change_points(runs: DataFrame, unit_keys: Sequence[str]) -> DataFrame:
    """Return the days a unit's state changes, with an episode-start flag and its running count."""
    window_spec = f"PARTITION BY {', '.join(unit_keys)} ORDER BY day"
    boundaries = runs.selectExpr(
        *unit_keys, "stack(2, first_day, 1, end_day, -1) AS (day, rise)"
    )
    return (
        aggregate_by(boundaries, [*unit_keys, "day"], "sum(rise) AS rise")
        .selectExpr(
            *unit_keys,
            "day",
            f"sum(rise) OVER ({window_spec}) > 0 AS begins",
            f"lead(day) OVER ({window_spec}) AS next_day",
        )
        .selectExpr("*", f"int(sum(int(begins)) OVER ({window_spec})) AS n_begun")
    )
